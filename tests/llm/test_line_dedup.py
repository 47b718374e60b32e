from wicketry.llm.line_dedup import drop_repeated_lines


def run(docs):
    return {r["doc_id"]: (r["text"], r["line_stats"]["n_lines"], r["line_stats"]["n_dropped"])
            for r in drop_repeated_lines(docs).collect()}


def test_shared_lines_stay_only_in_the_largest_document(documents):
    menu = "Home | Products | About us"
    got = run(documents([
        (1, f"{menu}\nfirst\n{menu}"), (2, f"second\n  {menu.upper()}\t"), (3, f"{menu}\n{menu}\nthird"),
        (4, "short line\nrest"), (5, "short line"), (6, "short line"), (7, None), (8, "")]))
    assert got[1] == ("first", 3, 2)
    assert got[2] == ("second", 2, 1)
    assert got[3] == (f"{menu}\n{menu}\nthird", 3, 0)
    assert got[4] == ("short line\nrest", 2, 0)
    assert got[7] == got[8] == ("", 1, 0)


def test_repeats_within_one_document_or_id_count_once(documents):
    line = "a line that is long enough"
    assert run(documents([(1, f"{line}\n{line}\n{line}"), (2, line)]))[1][2] == 0
    assert run(documents([(1, line), (1, line), (2, line)]))[1][2] == 0


def test_columns_stay_and_null_ids_pass(documents):
    line = "a line that is long enough"
    docs = documents([(None, line), (1, line), (2, line), (3, line)])
    cleaned = drop_repeated_lines(docs)
    assert cleaned.columns == [*docs.columns, "line_stats"]
    assert {r["doc_id"]: r["text"] for r in cleaned.collect()} == {None: line, 1: "", 2: "", 3: line}
    assert drop_repeated_lines(documents([])).count() == 0
