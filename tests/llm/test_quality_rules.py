from wicketry.llm.quality_rules import ablation, keep_good_documents, ledger, mask, passes

PROSE = "Every morning the baker opened her shop before dawn and set warm loaves by the window for passers to see"


def test_measurements(documents):
    text = "a b c d e x\n#a b c d e\n\nrow one\nrow one"
    rows = {r["doc_id"]: r for r in ledger(documents([(1, text), (2, None), (3, "p q r s t p q r s t")])).collect()}
    assert [rows[1][c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")] == [15, 24, 1, 1, 0]
    assert rows[3]["n_repeat_words"] == 10
    assert rows[2]["n_words"] == rows[2]["word_chars"] == 0


def test_policies_and_ablation_read_only_the_bits(documents):
    docs = documents([(1, PROSE), (2, "too short"), (3, PROSE.replace(" ", " *** ")), (4, None), (None, PROSE)])
    rows = ledger(docs)
    assert {r["doc_id"] for r in rows.where(passes(rows["failed_rules"], "base-1")).collect()} == {1, 3, None}
    gains = {r["rule"]: (r["failing"], r["only_this"]) for r in ablation(rows, "web-1").collect()}
    assert gains["too_few_words"][0] == 2 and gains["symbol_noise"] == (1, 1)
    assert mask(("too_few_words", "symbol_noise")) == 5
    kept = keep_good_documents(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {1, None}
    assert keep_good_documents(documents([])).count() == 0


def test_repeated_lines_weigh_by_their_words(documents):
    docs = documents([(1, f"Notes\n{PROSE}\nNotes"), (2, f"a line of six words here\n{PROSE}" + "\na line of six words here" * 3)])
    rows = {r["doc_id"]: r for r in ledger(docs).collect()}
    assert (rows[1]["dup_line_words"], rows[2]["dup_line_words"]) == (1, 18)
    failing = {r["rule"]: r["failing"] for r in ablation(ledger(docs), "web-2").collect()}
    assert failing["repeated_line_text"] == 1
    assert {r["doc_id"] for r in keep_good_documents(docs.withColumn("_quality", docs["text"])).collect()} == {1}
    assert keep_good_documents(docs, "web-1").count() == 0
