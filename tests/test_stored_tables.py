"""Lookups answer alike from stored tables and from the landing area."""
from wicketry.plans import reports


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_trace_counts_every_row(spark):
    def table(*numbers):
        return spark.createDataFrame([(n,) for n in numbers], "n bigint")

    names = ["header_rows", "player_rows", "delivery_rows", "match_fact_rows", "delivery_fact_rows"]
    tables = dict(zip(names, [table(1, 1, 2), table(1), table(2, 2), table(1), table(3)]))
    got = {r[0]: tuple(r[1:]) for r in reports.match_trace({k: (t, "n") for k, t in tables.items()}).collect()}
    assert got == {1: (2, 1, 0, 1, 0, False), 2: (1, 0, 2, 0, 0, True), 3: (0, 0, 0, 0, 1, False)}
