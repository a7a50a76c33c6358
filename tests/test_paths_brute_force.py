"""Grid paths, vision, random maps and turn audits against brute-force Python."""

from collections import deque
from itertools import permutations

import pyarrow.parquet as pq
import pytest
from gridtrace.operators import paths
from gridtrace.plans import queries
from gridtrace.sources.schemas import RUN_SCHEMA, TURN_SCHEMA

from conftest_library import data_dir

MOVES = {"HAUT": (-1, 0), "BAS": (1, 0), "GAUCHE": (0, -1), "DROITE": (0, 1)}


def load_maps(folder):
    maps = {}
    for row in pq.read_table(f"{folder}/map_cells.parquet").to_pylist():
        m = maps.setdefault(row["map_id"], {"cells": {}, "taille": row["taille"],
                                            "typologie": row["typologie"], "seed": row["seed"]})
        m["cells"][(row["r"], row["c"])] = row["entity"]
        m["taille"] = max(m["taille"], row["taille"])
    return maps


def bfs(m, source):
    dist = {source: 0}
    queue = deque([source])
    n = m["taille"]
    while queue:
        r, c = queue.popleft()
        for dr, dc in MOVES.values():
            nxt = (r + dr, c + dc)
            if 0 <= nxt[0] < n and 0 <= nxt[1] < n and nxt in m["cells"] and m["cells"][nxt] != 2 \
                    and nxt not in dist:
                dist[nxt] = dist[(r, c)] + 1
                queue.append(nxt)
    return dist


def cells_of(m, entity):
    return sorted(p for p, e in m["cells"].items() if e == entity)


@pytest.fixture(scope="module")
def maps():
    return load_maps(data_dir("sf0.01"))


def test_bfs_distances(spark, sf001, maps):
    got = {(r["map_id"], r["r"], r["c"]): r["distance"] for r in queries.bfs_distances(spark, sf001).collect()}
    expected = {}
    for map_id, m in maps.items():
        players = cells_of(m, 1)
        if players:
            for (r, c), d in bfs(m, players[0]).items():
                expected[(map_id, r, c)] = d
    assert got == expected


def test_optimal_steps_and_reachable(spark, sf001, maps):
    steps = {r["map_id"]: (r["n_or"], r["premier"], r["tout"])
             for r in queries.optimal_steps(spark, sf001).collect()}
    reach = {r["map_id"]: (r["n_or"], r["n_or_accessible"])
             for r in queries.reachable_gold(spark, sf001).collect()}
    for map_id, m in maps.items():
        players = cells_of(m, 1)
        if not players:
            assert map_id not in steps
            continue
        golds = cells_of(m, 3)
        from_player = bfs(m, players[0])
        reachable = [g for g in golds if g in from_player]
        assert reach[map_id] == (len(golds), len(reachable))
        if not golds:
            assert steps[map_id] == (0, 0, 0)
            continue
        premier = min((from_player[g] for g in reachable), default=None)
        tout = None
        if len(reachable) == len(golds):
            legs = {g: bfs(m, g) for g in golds}
            tout = min(from_player[order[0]] + sum(legs[a][b] for a, b in zip(order, order[1:]))
                       for order in permutations(golds))
        assert steps[map_id] == (len(golds), premier, tout), map_id


def grid_cells(spark, *grids):
    """Map 0, 1, ... from lines of J (player), $ (gold), E (enemy) and . (void)."""
    return spark.createDataFrame(
        [(i, len(lines), r, c, ".JE$".index(entity)) for i, lines in enumerate(grids)
         for r, line in enumerate(lines) for c, entity in enumerate(line)],
        "map_id long, taille int, r int, c int, entity int")


def test_steps_around_walls_and_on_maps_full_of_gold(spark):
    # 78 gold cells, the one in the last corner walled off.
    walled_gold = ["J" + "$" * 8, *["$" * 9] * 6, "$" * 8 + "E", "$" * 7 + "E$"]
    cells = grid_cells(spark, ["J.$", "...", "..."], ["JE$", ".E.", "..."], ["JE$", "EE.", "..."], ["J.", ".."], walled_gold)
    outside = spark.createDataFrame([(2, 3, -1, c, 0) for c in range(3)], cells.schema)
    facts = {r["map_id"]: (r["n_or"], r["n_or_accessible"], r["premier"], r["tout"])
             for r in paths.map_path_facts(spark, cells.union(outside)).collect()}
    assert facts == {0: (1, 1, 2, 2), 1: (1, 1, 6, 6), 2: (1, 0, None, None), 3: (0, 0, 0, 0), 4: (78, 77, 1, None)}


def test_coach_moves(spark, sf001, maps):
    got = {(r["map_id"], r["r"], r["c"]): (r["direction"], r["distance_cible"])
           for r in queries.coach_moves(spark, sf001).collect()}
    expected = {}
    for map_id, m in maps.items():
        golds = cells_of(m, 3)
        if not golds:
            continue
        dist = bfs(m, golds[0])
        n = m["taille"]
        for (r, c) in m["cells"]:
            options = sorted((dist[(r + dr, c + dc)], name) for name, (dr, dc) in MOVES.items()
                             if 0 <= r + dr < n and 0 <= c + dc < n and (r + dr, c + dc) in dist)
            expected[(map_id, r, c)] = (options[0][1], options[0][0]) if options else (None, None)
    assert got == expected


def test_local_vision(spark, sf001, maps):
    chars = {0: ".", 1: "J", 2: "E", 3: "$"}
    got = {(r["map_id"], r["rayon"]): (list(r["vision"]), r["ors_restants"], r["or_en_vue"])
           for r in queries.local_vision(spark, sf001).collect()}
    for map_id, m in maps.items():
        players = cells_of(m, 1)
        if not players:
            continue
        pr, pc = players[0]
        n = m["taille"]
        for rayon in (1, 2, 3):
            lines = []
            for i in range(-rayon, rayon + 1):
                line = ""
                for j in range(-rayon, rayon + 1):
                    r, c = pr + i, pc + j
                    inside = 0 <= r < n and 0 <= c < n and (r, c) in m["cells"]
                    line += chars.get(m["cells"][(r, c)], "?") if inside else "#"
                lines.append(line)
            gold = len(cells_of(m, 3))
            assert got[(map_id, rayon)] == (lines, gold, any("$" in x for x in lines))


def test_random_maps_respect_counts_and_are_reproducible(spark, sf001, maps):
    first = queries.random_map_generation(spark, sf001).collect()
    second = queries.random_map_generation(spark, sf001).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, second))
    by_seed = {}
    for r in first:
        by_seed.setdefault(r["seed"], []).append(r)
    params = {}
    for map_id in sorted(maps):
        m = maps[map_id]
        if m["seed"] is not None and m["seed"] not in params:
            params[m["seed"]] = (m["taille"], len(cells_of(m, 3)), len(cells_of(m, 2)))
    assert by_seed.keys() == params.keys()
    for seed, rows in by_seed.items():
        size, n_or, n_en = params[seed]
        assert len(rows) == size * size
        assert len({(r["r"], r["c"]) for r in rows}) == size * size
        counts = [sum(1 for r in rows if r["entity"] == e) for e in (1, 3, 2)]
        assert counts == [1, n_or, n_en]


def greedy(dr, dc):
    if dr == 0 and dc == 0:
        return None
    if abs(dr) >= abs(dc):
        return "BAS" if dr > 0 else "HAUT"
    return "DROITE" if dc > 0 else "GAUCHE"


def known_map(run, key_to_map):
    key = f"seed:{run['seed']}" if run["typologie"] == "aleatoire" else f"layout:{run['typologie']}"
    return key_to_map.get(key)


def map_keys(maps):
    return {(f"layout:{m['typologie']}" if m["seed"] is None else f"seed:{m['seed']}"): map_id
            for map_id, m in maps.items()}


def py_list(items):
    return "[" + ", ".join(items) + "]"
