"""Response parsing against a brute-force Python reading of the same rule."""

import json
import re

import pyarrow.parquet as pq
import pytest

from gridtrace.plans import queries

from conftest_library import data_dir

DIRECTIONS = {"HAUT", "BAS", "GAUCHE", "DROITE"}


def _no_duplicates(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("duplicate key")
    return dict(pairs)


def _reject_constant(name):
    raise ValueError(name)


def parse_block(block):
    try:
        obj = json.loads(block, object_pairs_hook=_no_duplicates, parse_constant=_reject_constant)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def brute_force(text):
    """(bloc, n_blocs, direction, raison) by scanning and parsing in Python."""
    if text is None:
        return None, 0, None, None
    found = re.findall(r"\{[^{}]*\}", text)
    for block in reversed(found):
        obj = parse_block(block)
        if obj is not None:
            d = obj.get("direction")
            d = d if isinstance(d, str) and d in DIRECTIONS else None
            r = obj.get("raison")
            r = r if d is not None and isinstance(r, str) else None
            return block, len(found), d, r
    return None, len(found), None, None


@pytest.fixture(scope="module")
def expected():
    table = pq.read_table(f"{data_dir('sf0.01')}/llm_responses.parquet").to_pylist()
    return {row["response_id"]: brute_force(row["reponse"]) for row in table}


def test_last_json_block_matches_brute_force(spark, sf001, expected):
    got = {r["response_id"]: (r["bloc"], r["n_blocs"]) for r in queries.last_json_block(spark, sf001).collect()}
    assert got.keys() == expected.keys()
    bad = [k for k in got if got[k] != expected[k][:2]]
    assert not bad, [(k, got[k], expected[k]) for k in bad[:5]]


def test_decisions_match_brute_force(spark, sf001, expected):
    rows = queries.decision_parse_batch(spark, sf001).collect()
    assert len(rows) == len(expected)
    bad = [r for r in rows if (r["direction"], r["raison"]) != expected[r["response_id"]][2:]
           or r["valide"] != (expected[r["response_id"]][2] is not None)]
    assert not bad, [(r, expected[r["response_id"]]) for r in bad[:5]]


def test_handmade_responses(spark):
    # Made-up model outputs for the test, one per tricky shape.
    texts = [
        (1, 'Je vais à gauche. {"direction": "GAUCHE"}'),
        (2, '{"direction": "HAUT"} puis {"direction": "haut"}'),
        (3, '{"direction": "BAS"} {pas du json}'),
        (4, '{"a": {"direction": "BAS"}}'),
        (5, '{"direction": "DROITE", "direction": "BAS"}'),
        (6, '{"direction": "BAS", "x": NaN}'),
        (7, ""),
        (8, None),
        (9, '{"direction": "BAS", "raison": 3}'),
        (10, '{"direction": "BAS", "raison": "été ✓"}'),
    ]
    df = spark.createDataFrame([(i, "r", 1, "m", None, t) for i, t in texts],
                               "response_id long, run_id string, tour int, modele string, "
                               "received_at timestamp, reponse string")
    from gridtrace.operators.responses import decision_parse_batch
    got = {r["response_id"]: (r["direction"], r["raison"]) for r in decision_parse_batch(df).collect()}
    assert got == {1: ("GAUCHE", None), 2: (None, None), 3: ("BAS", None), 4: ("BAS", None),
                   5: (None, None), 6: (None, None), 7: (None, None), 8: (None, None),
                   9: ("BAS", None), 10: ("BAS", "été ✓")}
