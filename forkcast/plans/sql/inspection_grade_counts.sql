-- Reference SQL (DuckDB dialect) for inspection_grade_counts, over the raw tables as views.
SELECT inspection_grade, count(*) AS n, 100.0 * count(*) / sum(count(*)) OVER () AS percent
FROM inspections GROUP BY inspection_grade
