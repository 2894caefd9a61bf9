"""Hand-written cases for the rules of decoding, enrichment, distributions and replays.

Players, ids and shots are made up for the tests.
"""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from salvo.operators import decode, distribution, enrich, export, validate
from salvo.operators.players import latest_players, player_history
from salvo.plans import jobs


def shot(game, match, attacker, hit=True, x=0, y=0, **extra):
    data = {"game": game, "match": match, "attacker": attacker, "scoreDelta": 5, "hit": hit, "origin": {"x": x, "y": y}}
    data.update(extra)
    return json.dumps({"ts": 1, "data": data, "cluster": "c1"})


def player(uuid, username, human):
    return json.dumps({"ts": 1, "data": {"uuid": uuid, "username": username, "human": human}})


def lines_of(df):
    return sorted((r["key"], r["value"]) for r in df.collect())


def test_shots_take_side_result_and_name_from_their_player(make_log):
    players = make_log([
        ("fjord:u7", player("u7", "Marisol", True), 1, 5),
        ("fjord:b2", player("b2", "Bot Gull-2", False), 2, 5),
    ])
    shots = make_log([
        ("fjord:r1", shot("fjord", "r1", "b2", True, 4, 1, destroyed="Tug"), 10, 9),
        ("fjord:r1", shot("fjord", "r1", "u7", False, 2, 3), 11, 10),
        ("fjord:r2", shot("fjord", "r2", "u7", True, 4, 4), 12, 11),
    ])
    assert lines_of(enrich.shot_lines_asof(shots, players)) == [
        ("fjord:r1", "ai:hit:4,1:Bot Gull-2"),
        ("fjord:r1", "human:miss:2,3:Marisol"),
        ("fjord:r2", "human:hit:4,4:Marisol"),
    ]


def _cells(df):
    return {r["game"]: {c: tuple(v) for c, v in r["cells"].items()} for r in df.collect()}


def test_distribution_sums_matches_of_a_game_and_keeps_games_apart(make_log):
    log = make_log([
        ("fjord:r1", "human:hit:4,0:Marisol", 1, 1),
        ("fjord:r2", "human:hit:4,0:Tove", 2, 2),
        ("fjord:r2", "ai:miss:4,0:Bot Gull-2", 3, 3),
        ("delta:r1", "ai:miss:4,0:Bot Tern-9", 4, 4),
    ])
    assert _cells(distribution.distribution_batch(log)) == {
        "fjord": {"4,0": (1, 0, 0, 2)},
        "delta": {"4,0": (1, 0, 0, 0)},
    }
    steps = {r["seq"]: (r["game"], json.loads(r["value"])) for r in distribution.distribution_changelog(log).collect()}
    counts = {"ai_miss": 0, "ai_hit": 0, "human_miss": 0, "human_hit": 1}
    assert steps[1] == ("fjord", {"4,0": counts})
    assert steps[2] == ("fjord", {"4,0": {**counts, "human_hit": 2}})
    assert steps[4] == ("delta", {"4,0": {**counts, "human_hit": 0, "ai_miss": 1}})


def test_only_a_single_json_object_is_read(make_log):
    """The damaged records are made up for the test."""
    good = ['{"ts":1}', ' \t{"ts":1}\n', '{"data.w":1,"data":{"w":2,"a.b":3},"trace.id":4}']
    bad = ['{"ts":1} {"ts":2}', '{"ts":1}}', '{"ts":1}] {}', '{"ts":1},{"ts":2}', "[1]", "", '"x"', '{"ts":1}, 5] {}']
    log = make_log([("g:m", v, i, i) for i, v in enumerate(good + bad)])
    rows = {r["seq"]: r for r in decode.decode_shots(log).collect()}
    assert [rows[i]["error"] for i in range(len(rows))] == [None] * 3 + ["malformed_json"] * len(bad)
    back = {r["seq"]: json.loads(r["value"]) for r in export.export_shot_envelopes(decode.decode_shots(log)).collect()}
    assert back[2] == json.loads(good[2])


def test_line_breaks_are_part_of_cells_and_names(make_log):
    log = make_log([("g:m", "ai:hit:1,3\n", 1, 1), ("g:m", "ai:hit:1,3\n:Ada", 2, 2), ("g:m", "ai:hit:1,3:\n", 3, 3)])
    rows = {r["seq"]: r for r in decode.parse_shot_lines(log).collect()}
    assert [rows[i]["for_replay"] for i in (1, 2, 3)] == [False, False, True] and rows[3]["username"] == "\n"


def test_rerun_finds_every_shot_in_one_place(make_log, spark, tmp_path):
    """Player q has no ``human`` today, though it had one when the shot was fired."""
    players = make_log([
        ("g:p", player("p", "Ada", True), 1, 1),
        ("g:q", player("q", "Bo", True), 2, 2),
        ("g:q", json.dumps({"data": {"uuid": "q"}}), 9, 90),
    ])
    shots = make_log([("g:m", shot("g", "m", who), 10 + i, 10 + i) for i, who in enumerate("pqz")])
    shots.write.parquet(str(tmp_path / "shots"))
    players.write.parquet(str(tmp_path / "players"))
    out = str(tmp_path / "out")
    lines = jobs.shot_enricher(spark, str(tmp_path / "shots"), str(tmp_path / "players"), out, reprocess=True)
    rejects = spark.read.parquet(f"{out}/quarantine/shots").collect()
    assert [r["seq"] for r in lines.collect()] == [10] and [(r["seq"], r["reason"]) for r in rejects] == [(11, "no_human")]


def test_rename_delete_asof_versus_snapshot(make_log):
    players = make_log([
        ("g:p", player("p", "Ada", True), 10, 20),
        ("g:p", player("p", "Bo", True), 11, 40),
        ("g:p", None, 12, 60),
    ])
    shots = make_log([(f"g:m", shot("g", "m", "p"), 100 + t, t) for t in (10, 30, 50, 70)])
    asof = {r["ts_ms"]: r["username"] for r in enrich.enrich_shots_asof(shots, players).collect()}
    assert asof == {30: "Ada", 50: "Bo"}
    assert enrich.enrich_shots_snapshot(shots, players).count() == 0
    reasons = {r["ts_ms"]: r["reason"] for r in enrich.unmatched_shots(shots, players).collect()}
    assert reasons == {10: "registered_later", 70: "deleted"}


def test_player_first_on_equal_time(make_log):
    players = make_log([("g:p", player("p", "Ada", False), 5, 7)])
    shots = make_log([("g:m", shot("g", "m", "p", False), 1, 7)])
    assert lines_of(enrich.shot_lines_asof(shots, players)) == [("g:m", "ai:miss:0,0:Ada")]


def test_join_uses_record_key_not_uuid_and_payload_game(make_log):
    players = make_log([("g2:p", player("someone-else", "Ada", True), 1, 1)])
    shots = make_log([("g1:m1", shot("g2", "m1", "p"), 2, 2)])
    out = enrich.enrich_shots_asof(shots, players).withColumn("game", F.substring_index("key", ":", 1))
    assert [(r["game"], r["username"]) for r in out.collect()] == [("g1", "Ada")]


def test_other_game_and_unknown(make_log):
    players = make_log([("g2:p", player("p", "Ada", True), 1, 1)])
    shots = make_log([("g1:m", shot("g1", "m", "p"), 2, 2), ("g1:m", shot("g1", "m", "q"), 3, 3)])
    reasons = {r["seq"]: r["reason"] for r in enrich.unmatched_shots(shots, players).collect()}
    assert reasons == {2: "other_game", 3: "unknown_player"}


def test_lenient_json_and_round_trip(make_log):
    value = '{"ts": "5", "data": {"game": "g", "attacker": "p", "hit": "true", "origin": {"x": "1", "y": 2.7, "z": 0}, "weapon": {"k": [1]}}, "trace": "x"}'
    log = make_log([("g:m", value, 1, 1), ("g:m", "{oops", 2, 2), ("g:m", '{"data": {"hit": "yes"}}', 3, 3)])
    rows = {r["seq"]: r for r in decode.decode_shots(log).collect()}
    assert (rows[1]["envelope_ts"], rows[1]["hit"], rows[1]["x"], rows[1]["y"]) == (5, True, 1, 2)
    assert {k: json.loads(v) for k, v in rows[1]["unknown"].items()} == {
        "data.origin.z": 0, "data.weapon": {"k": [1]}, "trace": "x"
    }
    assert rows[2]["error"] == "malformed_json" and rows[3]["error"] == "bad_type"
    out = export.export_shot_envelopes(decode.decode_shots(log))
    (back,) = out.collect()
    doc = json.loads(back["value"])
    assert doc["data"]["origin"] == {"x": 1, "y": 2, "z": 0} and doc["trace"] == "x" and doc["ts"] == 5


def test_bad_player_record_does_not_delete(make_log):
    players = make_log([("g:p", player("p", "Ada", True), 1, 1), ("g:p", "{broken", 2, 2)])
    assert [(r["key"], r["username"]) for r in latest_players(players).collect()] == [("g:p", "Ada")]
    assert [r["reason"] for r in validate.validate_player_log(players).collect()] == ["malformed_json"]
    assert player_history(players).count() == 1


def test_matched_shot_without_hit_is_rejected_unmatched_is_not(make_log):
    players = make_log([("g:p", player("p", "Ada", True), 1, 1)])
    no_hit = json.dumps({"data": {"game": "g", "attacker": "p", "origin": {"x": 1, "y": 1}}})
    stranger = json.dumps({"data": {"game": "g", "attacker": "q", "origin": {"x": 1, "y": 1}}})
    shots = make_log([("g:m", no_hit, 2, 2), ("g:m", stranger, 3, 3), ("g:m", "[1]", 4, 4)])
    reasons = {r["seq"]: r["reason"] for r in validate.validate_shot_log(shots, players).collect()}
    assert reasons == {2: "no_hit", 4: "malformed_json"}


def test_usual_records_are_read_as_one_structure_and_unusual_ones_by_field(make_log):
    usual = shot("fjord", "r1", "b2", True, 4, 1)
    # Made-up records: forms whose text alone does not tell what they are.
    unusual = [
        usual.replace('"scoreDelta": 5', '"scoreDelta": 5.9'), usual.replace('"b2"', "1.50"), usual.replace('"b2"', '{"id": 2}'),
        usual.replace('"hit": true', '"hit": 1'), usual + "x", usual.replace('"', "'"), usual.replace('{"x": 4, "y": 1}', "7"),
    ]
    log = make_log([("fjord:r1", value, i, 1) for i, value in enumerate([usual, *unusual])])
    plain = decode.plain_shots(log).filter("_plain").collect()
    assert [(r["seq"], r["_p_attacker"], r["_p_hit"], r["_p_x"]) for r in plain] == [(0, "b2", True, 4)]
    found = decode.decode_shots(log).orderBy("seq").select("attacker", "score_delta", "hit", "x", "error").collect()
    bad, malformed = (None, None, None, None, "bad_type"), (None, None, None, None, "malformed_json")
    assert [tuple(r) for r in found] == [
        ("b2", 5, True, 4, None), ("b2", 5, True, 4, None), ("1.5", 5, True, 4, None), bad,
        ("b2", 5, True, 4, None), malformed, malformed, bad,
    ]


def test_a_filter_on_parsed_lines_does_not_repeat_the_parsing(make_log):
    accepted = decode.parse_line_values(make_log([("a:b", "ai:hit:1,2:x", 1, 1)])).filter("for_replay")
    plan = accepted._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_replace(") <= 2
    assert [(r["x"], r["y"]) for r in accepted.collect()] == [(1, 2)]


def test_whole_distributions_are_made_after_the_last_sort(spark, make_log):
    rows = [("a:b", f"ai:{'hit' if i % 3 else 'miss'}:{i % 7},{i % 2}:x", i, i * 300) for i in range(60)]
    history = distribution.distribution_history(make_log(rows), 4_000)
    assert "collect_list" not in history._jdf.queryExecution().optimizedPlan().toString()
    want = {r["seq"]: r["cells"] for r in history.collect()}
    assert sum(sum(c) for c in want[59].values()) == 60
    # Records that come in many small batches give the same.
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, "5")
    try:
        assert {r["seq"]: r["cells"] for r in history.select("*").collect()} == want
    finally:
        spark.conf.set(size, before)
