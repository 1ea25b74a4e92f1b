import os

from menagerie import jobs
from menagerie.functions.history import valid_from_entries
from menagerie.plans.normalize import normalize_generation
from menagerie.sources.tables import read_table
from pyspark.sql import functions as F


def test_generations_without_species_stay_in_the_snapshot(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    species = {}
    for row in normalize_generation(read_table(spark, root, "generation_docs")).collect():
        species.setdefault(int(row.id), set()).update(s for s in row.species or [] if s is not None)
    found = {r.id: r.species for r in jobs.copy_generation_snapshot(spark, root).collect()}
    assert any(not names for names in found.values())
    assert found == {i: sorted(species[i]) for i in found} and set(species) == set(found)


def test_unreadable_generation_drops_only_its_own_key(spark):
    # Invented history; the second URL has no number.
    past = """array(
        named_struct('generation', named_struct('url', 'g/2/'), 'types', array(named_struct('type', named_struct('name', 'fire')))),
        named_struct('generation', named_struct('url', 'g/x/'), 'types', array(named_struct('type', named_struct('name', 'ice')))))"""
    row = spark.range(1).select(valid_from_entries(F.expr(past), F.array(F.lit("rock"))).alias("e")).first()
    assert [(e.valid_from, e.types) for e in row.e] == [(0, ["fire"]), (3, ["ice"])]


def test_increments_stay_side_by_side(spark, scratch, data_dir):
    root = f"{data_dir}/sf0.001"
    first = jobs.append_creature_snapshot(spark, root, scratch).collect()
    files = {os.path.join(d, f) for d, _, names in os.walk(scratch) for f in names}
    assert first and jobs.append_creature_snapshot(spark, root, scratch).count() == 0
    assert {os.path.join(d, f) for d, _, names in os.walk(scratch) for f in names} == files
