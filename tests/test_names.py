"""Spellings of player names; the names are made up for these tests."""

from itertools import combinations

from wicketry import jobs
from wicketry.plans import names

LISTS = "side string, list_id int, player_name string"
# Each person of a side with the spellings that three scorers use.
PEOPLE = {
    ("Northby", 1): ["Hana Lumonmoor", "H Lumonmoor", "Lumonmoor, Hana", "HANA LUMONMOOR", "Hana Lumonmor"],
    ("Northby", 2): ["Zoé Ardenholt", "Ardenholt, Zoe", "ZK Ardenholt", " Zoe  K Ardenholt"],
    ("Northby", 3): ["Ivo Ardenholt", "I Ardenholt"],
    ("Southby", 4): ["Jem Yarenby", "Yarenby, Jem"],
    ("Southby", 5): ["Juno Yarenby", "Yarenby, Juno"],
}


def _lists(spark, repeats=1):
    rows, number = [], 0
    for (side, _), spellings in PEOPLE.items():
        for i, name in enumerate(spellings):
            for _ in range(3 if i == 0 else 1):
                number += 1
                rows.append((side, number, name))
    odd = [(None, 1, "H Lumonmoor"), ("Northby", 1, None), ("Northby", 98, ""), ("Northby", 99, "Li")]
    return spark.createDataFrame((rows + odd) * repeats, LISTS)


def _same(groups):
    return {pair for g in groups for pair in combinations(sorted(g), 2)}


def test_pairs_join_each_persons_spellings(spark):
    want = {(side, *pair) for (side, _), g in PEOPLE.items() for pair in _same([g])}
    for repeats in (1, 2):
        got = [tuple(r) for r in names.same_person_pairs(_lists(spark, repeats)).collect()]
        assert len(got) == len(set(got)) and set(got) == want


def test_an_initial_fits_two_relatives_unless_listed_beside_one(spark):
    rows = [("A", 1, "Jem Yarenby"), ("A", 2, "Juno Yarenby"), ("A", 3, "J Yarenby"),
            ("B", 4, "Jem Yarenby"), ("B", 4, "J Yarenby")]
    got = {tuple(r) for r in names.same_person_pairs(spark.createDataFrame(rows, LISTS)).collect()}
    assert got == {("A", "J Yarenby", "Jem Yarenby"), ("A", "J Yarenby", "Juno Yarenby")}
    persons = {(r.side, r.player_name): r.person_key for r in names.resolve_persons(spark.createDataFrame(rows, LISTS)).collect()}
    assert persons["A", "J Yarenby"] == persons["B", "J Yarenby"] == "j yarenby"


def test_persons_beat_leaving_names_alone(spark):
    rows = names.resolve_persons(_lists(spark)).collect()
    groups = {}
    for r in rows:
        groups.setdefault(r.person_key, set()).add(r.player_name)
    # Leaving names alone finds none of these pairs.
    assert _same(groups.values()) == _same(PEOPLE.values())
    assert {r.canonical_name for r in rows if r.player_name == "H Lumonmoor"} == {"Hana Lumonmoor"}


def test_no_lists_give_no_rows(spark):
    none = spark.createDataFrame([], LISTS)
    assert names.same_person_pairs(none).count() == 0 and names.resolve_persons(none).count() == 0


def test_team_sheet_pairs_agree_with_held_out_registry_ids(spark, data_root):
    found = {tuple(r) for r in jobs.player_name_resolution_pairs(spark, f"{data_root}/sf0.01").collect()}
    ids = {}
    for r in spark.read.parquet(f"{data_root}/sf0.01/team_sheets.parquet").where("registry_id is not null").collect():
        ids.setdefault(r.club_id, {}).setdefault(r.player_name, set()).add(r.registry_id)
    true = {(club, a, b) for club, of in ids.items() for a, b in combinations(sorted(of), 2) if of[a] & of[b]}
    labelled = {(club, a, b) for club, a, b in found if a in ids.get(club, ()) and b in ids[club]}
    assert len(labelled & true) >= 0.97 * len(labelled)
    assert len(labelled & true) >= 0.95 * len(true)
