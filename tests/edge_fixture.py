"""A tiny landing area shaped to hit the pipeline's branches.

All documents, names and teams below are made up for the tests; they are not
legal cricket and not real data.
"""

import datetime as dt

M9001 = """{"meta":{"data_version":"1.1.0","created":"2024-01-07","revision":1},
 "info":{"match_type_number":9001,"match_type":"ODI","season":"2023/24","team_type":"international",
  "overs":50,"gender":"male","city":"Bengaluru","venue":"North Oval","dates":["2024-01-06"],
  "event":{"name":"Tri Cup","match_number":1},"teams":["Avon","Brent"],
  "players":{"Avon":["A1","A2"],"Brent":["B1","X"]},
  "registry":{"people":{"A1":"aaaa0001","A2":"aaaa0002","B1":"bbbb0001","X":"xxxx0001"}},
  "officials":{"match_referees":["R1"],"reserve_umpires":["U4"],"tv_umpires":["U3"],"umpires":["U1","U2"]},
  "toss":{"winner":"Avon","decision":"bat"},"outcome":{"winner":"Avon","by":{"runs":11}},"player_of_match":["A2"]},
 "innings":[
  {"team":"Avon","overs":[
   {"over":0,"deliveries":[
    {"batter":"A1","non_striker":"A2","bowler":"B1","runs":{"batter":4,"extras":0,"total":4}},
    {"batter":"A1","non_striker":"A2","bowler":"B1","runs":{"batter":0,"extras":1,"total":1},"extras":{"wides":1}},
    {"batter":"A1","non_striker":"A2","bowler":"B1","runs":{"batter":0,"extras":3,"total":3},"extras":{"noballs":1,"legbyes":2}}]},
   {"over":1,"deliveries":[
    {"batter":"A2","non_striker":"A1","bowler":"B1","runs":{"batter":6,"extras":0,"total":6}},
    {"batter":"A2","non_striker":"A1","bowler":"B1","runs":{"batter":0,"extras":0,"total":0},
     "wickets":[{"player_out":"A2","kind":"caught","fielders":[{"name":"X"}]}]}]}]},
  {"team":"Brent","overs":[
   {"over":0,"deliveries":[
    {"batter":"B1","non_striker":"X","bowler":"A1","runs":{"batter":2,"extras":0,"total":2}},
    {"batter":"B1","non_striker":"X","bowler":"A1","runs":{"batter":1,"extras":0,"total":1},
     "wickets":[{"player_out":"B1","kind":"run out"},{"player_out":"X","kind":"retired hurt"}]}]}]}]}"""

M9002 = """{"meta":{"data_version":"1.1.0","created":"2024-01-07","revision":2},
 "info":{"match_type_number":9002,"match_type":"ODI","season":2024,"overs":50,"city":"Bengaluru",
  "venue":"South Park","dates":["2024-01-06","2024-01-07"],"event":{"name":"Tri Cup","stage":"Final"},
  "teams":["Avon","Cole"],"players":{"Avon":["A1","A2"],"Cole":["C1","X"]},
  "toss":{"winner":"Avon","decision":"field"},"outcome":{"winner":"Cole"}},
 "innings":[{"team":"Cole","overs":[{"over":0,"deliveries":[
  {"batter":"X","non_striker":"C1","bowler":"A2","runs":{"batter":1,"extras":0,"total":1},"extras":{},"wickets":[]}]}]}]}"""

BATCH = """[{"meta":{},"info":{"match_type_number":9003,"match_type":"ODI","city":"Bengaluru","venue":"North Oval",
   "dates":["2024-01-08"],"teams":["Avon","Brent"],"players":{"Avon":["A1","A2"],"Brent":["B1"]},
   "toss":{"winner":"Brent","decision":"field"},"outcome":{"result":"tie"}},
  "innings":[{"team":"Avon","overs":[{"over":0,"deliveries":[
   {"batter":"A1","non_striker":"A2","bowler":"B1","runs":{"batter":0,"extras":0,"total":0}}]}]}]},
 {"meta":{},"info":{"match_type_number":9004,"match_type":"ODI","city":"","venue":"Desert Ground",
   "dates":["2024-02-29"],"teams":["Avon","Brent"],"players":{"Avon":["A1","A2"],"Brent":["B1"]},
   "toss":{"winner":"Avon","decision":"bat"},"outcome":{"winner":"Avon"}},
  "innings":[{"team":"Avon","overs":[{"over":0,"deliveries":[
   {"batter":"A1","non_striker":"A2","bowler":"B1","runs":{"batter":3,"extras":0,"total":3}}]}]}]},
 {"meta":{},"info":{"match_type_number":9005,"match_type":"ODI","city":"Leeds","venue":"East Field",
   "dates":["2024-04-07"],"teams":["Brent","Cole"],"players":{},
   "toss":{"winner":"Cole","decision":"bat"},"outcome":{"result":"no result"}},"innings":[]},
 {"meta":{},"info":{"match_type_number":9006}}]"""

BROKEN = '{"meta":'

T0 = dt.datetime(2024, 1, 7, 10, 0, 0)

# Landed files: the four edge documents, an empty file, an older version of
# 9002's path (superseded), an exact repeat of a row, trailing junk and a
# repeated key (both rejected).
FILES = [
    ("tri/9001.json", M9001, T0),
    ("tri/9002.json", M9002.replace('"revision":2', '"revision":1').replace('"winner":"Cole"', '"winner":"Avon"'),
     T0 - dt.timedelta(days=1)),
    ("tri/9002.json", M9002, T0),
    ("tri/batch.json", BATCH, T0),
    ("tri/batch.json", BATCH, T0),
    ("tri/broken.json", BROKEN, T0),
    ("tri/empty.json", "", T0),
    ("tri/junk.json", '{"meta":{},"info":{},"innings":[]} trailing junk', T0),
    ("tri/dupkey.json", '{"meta":{},"info":{"gender":"male","gender":"male"},"innings":[]}', T0),
]

LINE_DOC = ('{"meta":{"revision":1},"info":{"match_type_number":7001,"match_type":"T20","teams":["Avon","Cole"],'
            '"dates":["2023-05-01"]},"innings":[]}')
# One JSON Lines export: a byte-order mark before line 1, a blank line, a junk
# line, an array (never stripped in this layout) and a trailing blank line.
LINES = [
    ("exports/history-0000001.jsonl", 1, "\ufeff" + LINE_DOC),
    ("exports/history-0000001.jsonl", 2, ""),
    ("exports/history-0000001.jsonl", 3, "not json"),
    ("exports/history-0000001.jsonl", 4, "[" + LINE_DOC + "]"),
    ("exports/history-0000001.jsonl", 5, LINE_DOC),
    ("exports/history-0000001.jsonl", 6, "   "),
]


def write_edge_landing(spark, folder: str) -> str:
    files = spark.createDataFrame(
        [(p, len(c.encode("utf-8")), t, c) for p, c, t in FILES],
        "file_path string, size_bytes bigint, last_modified timestamp, content string")
    lines = spark.createDataFrame(
        [(p, n, T0 + dt.timedelta(days=30), line) for p, n, line in LINES],
        "file_path string, line_number bigint, last_modified timestamp, line string")
    venues = spark.createDataFrame(
        [(1, "north oval ", "Bengaluru", None, "India", 0, " Flat ", True, None, None, None, None, 12.9, 77.6,
          dt.datetime(2020, 1, 1)),
         (2, "North Oval", "bengaluru", None, "India", 30000, "Green", True, None, None, None, None, 95.0, 77.6,
          dt.datetime(2021, 1, 1)),
         (3, "East Field", None, None, "England", 18000, None, None, None, None, None, None, None, None,
          dt.datetime(2021, 1, 1))],
        "record_id bigint, venue_name string, city string, state string, country string, capacity bigint, "
        "pitch string, flood_light boolean, established_dt date, playing_area string, other_sports string, "
        "curator string, latitude double, longitude double, updated_ts timestamp")
    venues = venues.selectExpr("*", "cast(latitude as decimal(10,6)) as lat2",
                               "cast(longitude as decimal(10,6)) as lon2").drop("latitude", "longitude") \
        .withColumnRenamed("lat2", "latitude").withColumnRenamed("lon2", "longitude")
    files.coalesce(1).write.parquet(f"{folder}/match_files.parquet")
    lines.coalesce(1).write.parquet(f"{folder}/match_lines.parquet")
    venues.coalesce(1).write.parquet(f"{folder}/venue_registry.parquet")
    return folder


def write_documents(spark, folder: str, documents: list[str]) -> str:
    """A landing area of one file per document, without exports."""
    files = spark.createDataFrame(
        [(f"cup/{i}.json", len(text.encode("utf-8")), T0, text) for i, text in enumerate(documents)],
        "file_path string, size_bytes bigint, last_modified timestamp, content string")
    lines = spark.createDataFrame(
        [], "file_path string, line_number bigint, last_modified timestamp, line string")
    files.coalesce(1).write.parquet(f"{folder}/match_files.parquet")
    lines.write.parquet(f"{folder}/match_lines.parquet")
    return folder
