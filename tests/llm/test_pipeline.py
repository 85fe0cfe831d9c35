"""The corpus pipeline drops what each stage is for and keeps clean documents."""

from __future__ import annotations

import random

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
FOOTER = "This footer line is in many of the documents."


def prose(seed, n):
    rnd = random.Random(seed)
    return " ".join("".join(rnd.choice(["ba", "do", "ri", "mel", "ton", "su"]) for _ in range(rnd.randint(1, 4))) for _ in range(n))


def test_stages_keep_clean_documents(spark, tmp_path):
    # Texts made up for this test: clean ones, junk, a copy of a clean one and a leaked test item.
    junk = set(range(0, 240, 4))
    texts = {i: prose(i, 60).replace(" ", " ### ") if i in junk else prose(i, 60) for i in range(240)}
    for i in (1, 2, 3, 5):
        texts[i] += "\n" + FOOTER
    item = prose(999, 30)
    texts |= {300: texts[7].upper(), 301: f"{prose(998, 40)} {item} {prose(997, 40)}"}
    rows = [(i, t, "en", f"s{i % 3}", len(t)) for i, t in texts.items()]
    tables = {"documents": (rows, COLUMNS), "labels": ([(i, int(i not in junk), 0) for i in range(240)], "doc_id long, quality int, toxic int"),
              "benchmark": ([(1, item)], "item_id long, text string")}
    for name, (data, schema) in tables.items():
        spark.createDataFrame(data, schema).write.parquet(str(tmp_path / f"{name}.parquet"))

    docs, kept = spark.read.parquet(str(tmp_path / "documents.parquet")), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
    clean = set(texts) - junk
    assert set(kept["quality"]) == clean
    assert [i for i, t in kept["lines"].items() if FOOTER in t] == [5] and set(kept["lines"]) == clean
    assert set(kept["near_duplicates"]) == clean - {300}
    assert set(kept["decontamination"]) == clean - {300, 301}

    mix = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert mix and {r.doc_id for r in mix} <= set(kept["decontamination"]) and {r.copies for r in mix} <= {1, 2}
