"""Models checked by held-out accuracy or against brute-force recomputation."""

from __future__ import annotations

import numpy as np
import pytest
from salesmart.plans import models


def test_recommendations_leave_out_owned_products_and_know_what_sells_together(spark):
    """Lamps sell with bulbs; the other products sell alone, and chairs sell most."""
    rows = [(f"p{i}", f"o{i}", p) for i in range(20) for p in ("lamp", "bulb")]
    rows += [(f"q{i}", f"r{i}", "chair") for i in range(50)]
    rows += [(f"s{i}", f"t{i}", f"item{i}") for i in range(12)]
    rows += [("collector", f"u{i}", f"item{i}") for i in range(12)] + [("new", "v", "lamp"), (None, "w", "lamp"), ("none", "x", None)]
    wide = spark.createDataFrame(rows + rows[:5], "customer_unique_id string, order_id string, product_id string")
    out = {}
    for r in models.product_recommendations_from(wide).orderBy("customer_unique_id", "rank").collect():
        out.setdefault(r.customer_unique_id, []).append(r.product_id)
    assert set(out) == {r[0] for r in rows} - {None, "none"}
    assert out["new"][:2] == ["bulb", "chair"] and len(out["new"]) == 10
    assert out["collector"] == ["chair", "lamp", "bulb"]
    owned = {(person, product) for person, _, product in rows}
    assert not any((person, product) in owned for person, products in out.items() for product in products)


def test_recommendations_add_up_over_all_products_bought_together(spark):
    """Two products sell with 60 others each, most often with their own; only "shared" sells with both."""
    rows = [(f"{main}{i}{j}", f"{main}{i}{j}", p) for main in ("pot", "pan") for i in range(60) for j in range(2) for p in (main, f"{main} lid {i}")]
    rows += [(f"{main}{j}", f"{main}{j}", p) for main in ("pot", "pan") for j in range(2) for p in (main, "shared")]
    rows += [("cook", "x", "pot"), ("cook", "y", "pan")]
    wide = spark.createDataFrame(rows, "customer_unique_id string, order_id string, product_id string")
    best = models.product_recommendations_from(wide).filter("customer_unique_id = 'cook' AND rank = 1").first()
    assert best.product_id == "shared"
