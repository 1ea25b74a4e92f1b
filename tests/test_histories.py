"""Type populations, document versions, late species and key checks, against step-by-step versions."""

import datetime as dt
import json
import os
from collections import Counter, defaultdict

import pytest

from menagerie import jobs
from menagerie.plans import constraints, document_history, population

T0 = dt.datetime(2026, 3, 1)


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_dir):
    path = f"{data_dir}/{request.param}"
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def population_by_creature(generations, types, history, creatures, species):
    born = {c: first for c, s in creatures for s2, first in species if s == s2}
    held = Counter()
    for creature, first in born.items():
        versions = defaultdict(set)
        for type_id, owner, start in history:
            if owner == creature:
                versions[start].add(type_id)
        for g in generations:
            starts = [s for s in versions if s <= g]
            if g >= first and starts:
                held.update((g, t) for t in versions[max(starts)])
    return {(g, t): held[g, t] for g in generations for t in types}


def test_population_with_dropped_and_regained_types(spark):
    # Made-up histories: 1 drops type 5 and regains it, 2 has versions before its species, 3 has none.
    history = [(5, 1, 1), (6, 1, 3), (5, 1, 6), (6, 1, 6), (5, 2, 1), (6, 2, 2), (7, 2, 9), (5, 4, 2)]
    creatures, species = [(1, 10), (2, 11), (3, 10), (4, 12)], [(10, 1), (11, 4), (12, 4)]
    generations, types = [1, 2, 3, 4, 6, 8, 12], [5, 6, 7, 8]
    found = population.type_population(
        spark.createDataFrame([(g,) for g in generations + [3]], "id int"),
        spark.createDataFrame([(t, f"t{t}") for t in types], "type_id int, type_name string"),
        spark.createDataFrame(history, "type_id int, creature_id int, first_generation int"),
        spark.createDataFrame(creatures, "creature_id int, species_id bigint"),
        spark.createDataFrame(species, "species_id bigint, first_generation int"),
    ).collect()
    assert {(r.generation, r.type_id): r.creatures for r in found} == population_by_creature(generations, types, history, creatures, species)
    assert len(found) == len(generations) * len(types)


def test_population_of_landed_files(spark, folder):
    rows = lambda df, *columns: [tuple(r) for r in df.select(*columns).collect()]
    species = dict(rows(jobs.load_species(spark, folder), "species_name", "first_generation"))
    by_id = rows(jobs.load_creatures(spark, folder).join(jobs.load_species(spark, folder), "species_id"), "creature_id", "species_name")
    generations = {r[0] for r in rows(jobs.json_array_scan(spark, folder).where("collection = 'generation' AND id IS NOT NULL"), "id")}
    types = [r[0] for r in rows(jobs.load_types(spark, folder), "type_id")]
    history = rows(jobs.load_type_history(spark, folder), "type_id", "creature_id", "first_generation")
    expected = population_by_creature(generations, types, history, by_id, species.items())
    found = {(r.generation, r.type_id): r.creatures for r in jobs.type_population_by_generation(spark, folder).collect()}
    assert found == expected and sum(found.values()) > 0


def versions_one_by_one(documents):
    by_id = defaultdict(list)
    for d in sorted(documents, key=lambda d: (d.fetched_at, d.fetch_id)):
        content = tuple(d[c] for c in document_history.CONTENT)
        runs = by_id[d.id]
        if runs and runs[-1][1] == content:
            runs[-1][2] += 1
        else:
            runs.append([d.fetched_at, content, 1])
    for i, runs in by_id.items():
        for n, (start, content, fetches) in enumerate(runs):
            yield i, n + 1, start, runs[n + 1][0] if n + 1 < len(runs) else None, fetches, content


def test_document_versions(spark, folder):
    from menagerie.plans.normalize import normalize_creature, valid_creature_documents
    from menagerie.sources.tables import creature_docs

    documents = normalize_creature(valid_creature_documents(creature_docs(spark, folder))).collect()
    found = [(*r[:5], tuple(r[5:])) for r in jobs.creature_document_history(spark, folder).collect()]
    assert sorted(found, key=lambda r: r[:2]) == sorted(versions_one_by_one(documents), key=lambda r: r[:2])


def test_document_that_returns_to_earlier_content(spark):
    # Made-up documents: three contents, an invalid document and a failed fetch.
    past = [{"generation": {"url": f"generation/{g}/"}, "types": [{"type": {"name": t}}]} for g, t in ((1, "x"), (3, "y"), (5, "z"))]
    body = lambda **changed: json.dumps({"id": 4, "name": "n", "species": {"name": "s"}, "stats": [], "moves": [], "types": [], "past_types": past[:1]} | changed)
    a, b, bad = body(), body(name="null"), body(name=None)
    c = body(past_types=past)
    hours = [a, a, bad, a, b, a, c, c, "{", body(id=5), None]
    rows = [(100 - i, "u", T0 + dt.timedelta(hours=i), 200 if text else 503, text) for i, text in enumerate(hours)]
    log = spark.createDataFrame(rows, "fetch_id long, url string, fetched_at timestamp, status int, body string").repartition(4)
    found = sorted(tuple(r)[:6] for r in document_history.document_history(log).collect())
    at = lambda i: T0 + dt.timedelta(hours=i)
    assert found == [(4, 1, at(0), at(4), 3, "n"), (4, 2, at(4), at(5), 1, "null"), (4, 3, at(5), at(6), 1, "n"), (4, 4, at(6), None, 2, "n"), (5, 1, at(9), None, 1, "n")]


def species_log(spark, *documents):
    rows = [(i, f"x/{i}", T0 + dt.timedelta(hours=i), 200, d if isinstance(d, str) else json.dumps(d)) for i, d in enumerate(documents)]
    return spark.createDataFrame(rows, "fetch_id long, url string, fetched_at timestamp, status int, body string")


def test_every_kind_of_broken_key(spark):
    # Made-up rows that break each declared key in a known number of ways.
    table = lambda ddl, *rows: spark.createDataFrame(list(rows), ddl)
    tables = {
        "species": table("species_id bigint", (1,), (1,), (1,), (None,)),
        "moves": table("move_id bigint", (1,), (2,)),
        "types": table("type_id int"),
        "creatures": table("creature_id int, species_id bigint", (1, 1), (2, 9), (3, None)),
        "stats": table("creature_id int", (1,), (4,), (4,), (None,)),
        "type_history": table("type_id int, creature_id int", (1, 1), (1, 1), (1, None), (2, 1)),
        "creature_moves": table("move_id bigint, creature_id int", (1, 1), (2, 1), (3, 8), (3, 8)),
    }
    found = {tuple(r)[:3]: tuple(r)[3:] for r in constraints.constraint_audit(tables).collect()}
    assert found == {
        ("species", "primary", "species_id"): (4, 3), ("moves", "primary", "move_id"): (2, 0), ("types", "primary", "type_id"): (0, 0),
        ("creatures", "primary", "creature_id"): (3, 0), ("stats", "primary", "creature_id"): (4, 2),
        ("type_history", "primary", "type_id,creature_id"): (4, 2), ("creature_moves", "primary", "move_id,creature_id"): (4, 1),
        ("creatures", "foreign", "species_id"): (3, 1), ("stats", "foreign", "creature_id"): (4, 2),
        ("type_history", "foreign", "creature_id"): (4, 0), ("creature_moves", "foreign", "creature_id"): (4, 2),
        ("type_history", "foreign", "type_id"): (4, 4), ("creature_moves", "foreign", "move_id"): (4, 2),
    }


def test_order_of_map_entries_does_not_matter(spark):
    row = "'n' AS name, 's' AS species, array(1) AS stats, array('m') AS moves"
    maps = ["map(0, array('x'), 3, array('y'))", "map(3, array('y'), 0, array('x'))", "map(0, array('y'), 3, array('x'))"]
    digests = [spark.sql(f"SELECT {row}, {m} AS types_by_generation").select(document_history.content_digest()).first()[0] for m in maps]
    assert digests[0] == digests[1] != digests[2]
