"""The corpus pipeline on documents made up for the test: ids repeat or are missing, columns
have names that stages use themselves, and texts have line breaks."""

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, n_chars long, n_words string, row long, key long, gone long"


def _frame(spark, rows):
    return spark.createDataFrame([(i, t, lang, len(t or ""), "own", 1, 2, 3) for i, t, lang in rows], SCHEMA)


def _texts(many, words=90, seed=4):
    rng = random.Random(seed)
    return ["\n".join(" ".join("".join(rng.choice(["ba", "ne", "ti", "lo", "ru"]) for _ in range(rng.randint(1, 4)))
                               for _ in range(9)) for _ in range(words // 9)) for _ in range(many)]


def test_stages_decide_by_row_and_keep_all_columns(spark, tmp_path):
    texts = _texts(40)
    shared = " ".join(f"shared{k}" for k in range(40))
    rows = [(i // 2, t, "xx") for i, t in enumerate(texts[:30])]  # each id twice
    rows += [(None, t, "xx") for t in texts[30:36]]
    odd = [(90, "ᐃᓄᒃᑎᑐᑦ ᐅᖃᐅᓯᖅ " * 30, None), (None, "12 34", None), (91, None, None)]
    copies = [(7, texts[0], "xx"), (0, texts[0], "xx"), (None, texts[31], None)]
    docs = _frame(spark, rows + odd + copies)
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns
    assert kept.count() == len(rows + copies)
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, kept, "")
    assert sorted((r.doc_id is None, r.doc_id or 0, r.text) for r in kept.collect()) == sorted(
        (i is None, i or 0, t) for i, t, _ in rows)
    assert kept.columns == docs.columns

    repeated = _frame(spark, [(1, f"{texts[0]}\n{shared}\nand\n  more", None), (1, f"one\n{shared} two\n", None),
                              (None, texts[1], None), (3, shared, None)])
    cut = corpus_pipeline.cut_repeated_passages(spark, repeated, "")
    assert cut.columns == docs.columns
    assert {r.text: r.n_chars for r in cut.collect()} == {
        t: len(t) for t in (f"{texts[0]}\nand\n  more", "one\ntwo\n", texts[1])}

    spark.createDataFrame([(1, texts[1]), (2, texts[39])], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet")
    clean = corpus_pipeline.drop_benchmark_leaks(spark, cut, str(tmp_path))
    assert sorted(r.text for r in clean.collect()) == sorted([f"{texts[0]}\nand\n  more", "one\ntwo\n"])
    assert corpus_pipeline.pack_sequences(spark, clean, "").select("sequence_id").distinct().count() == 1


def test_languages_that_were_not_learned_are_rejected(spark):
    from ledgermart.llm.language_id import fit_language_model, predict_language

    docs = _frame(spark, [(i, t, "xx") for i, t in enumerate(_texts(300, seed=9))])
    model = fit_language_model(docs)
    assert predict_language(docs, model).where("not accepted").count() <= 1
    rng = random.Random(1)
    others = ["".join(rng.choice("qwxzjkvpghfy ") for _ in range(300)) for _ in range(20)]
    found = predict_language(_frame(spark, [(i, t, None) for i, t in enumerate(others)]), model)
    assert found.where("accepted").count() == 0
