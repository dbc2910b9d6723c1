"""SQL tables by name, catalog changes, forecasts and suggestions, on tables made up for the tests or given."""

import random

from playmart.operators.deliveries import catalog_changes


def test_catalog_changes(spark):
    frame = lambda rows: spark.createDataFrame(rows, "nbr string, name string, dur int")
    old = frame([("same", "a", 1), ("same", "a", 1), ("gone", "b", 2), ("other", "c", None), ("twice", "d", 3), ("twice", "e", 3)])
    new = frame([("same", "a", 1), ("fresh", "b", 2), ("other", "C", 4), ("twice", "e", 3), ("twice", "d", 3), ("twice", "d", 3)])
    found = {r.nbr: (r.change, r.changed_columns) for r in catalog_changes(old, new).collect()}
    assert found == {"gone": ("removed", []), "fresh": ("added", []), "other": ("changed", ["dur", "name"])}
    assert catalog_changes(old, old).isEmpty()
