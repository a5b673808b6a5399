"""Deletions by the schema's rules against a walk over Python sets."""

import pytest

from shopledger import schema
from shopledger.operators.maintenance import delete_rows
from shopledger.plans import deletes
from shopledger.sources.tables import read_table

TABLES = [t for t in schema.TABLE_ORDER if t != "employee_audit"]


def _delete(db, table, ids):
    """(effects, tables afterwards) of one deletion over lists of dicts."""
    doomed = {t: set() for t in db}
    doomed[table] = {r[schema.table(table).key] for r in db[table]} & ids
    for _ in db:  # as many steps as there are tables reach everything
        for ref in schema.REFERENCES:
            if ref.on_delete == "cascade":
                doomed[ref.child] |= {r[schema.table(ref.child).key] for r in db[ref.child] if r[ref.column] in doomed[ref.parent]}
    blocked = {(ref.parent, r[ref.column], "blocked") for ref in schema.REFERENCES if ref.on_delete == "no_action"
               for r in db[ref.child] if r[ref.column] in doomed[ref.parent]}
    if blocked:
        return blocked, db
    effects = {(t, i, "deleted") for t, ids in doomed.items() for i in ids}
    after = {t: [dict(r) for r in rows if r.get(schema.table(t).key) not in doomed[t] or schema.table(t).key is None] for t, rows in db.items()}
    for ref in schema.REFERENCES:
        if ref.on_delete == "set_null":
            for r in after[ref.child]:
                if r[ref.column] in doomed[ref.parent]:
                    r[ref.column] = None
                    effects.add((ref.child, r[schema.table(ref.child).key], "cleared"))
    return effects, after


@pytest.mark.parametrize("sub", ["sf0.001", "odd"])
def test_seven_deletions_match_a_plain_walk(spark, data_dir, sub, tmp_path):
    folder = f"{data_dir}/{sub}"
    got = sorted(tuple(r) for r in deletes.delete_rows(spark, folder, str(tmp_path)).collect())
    db = {t: [r.asDict() for r in read_table(spark, folder, t).collect()] for t in TABLES}
    requests = read_table(spark, folder, "admin_requests").collect()
    asked = lambda e: {r[f"{e}_id"] for r in requests if (r.entity, r.action) == (e, "delete")} - {None}
    steps = [
        ("stores", lambda: {17, 41}), ("stores", lambda: {64}), ("suppliers", lambda: {r["supplier_id"] for r in db["suppliers"] if r["contact_person"] is None}),
        ("products", lambda: {r["product_id"] for r in db["products"] if r["stock"] is not None and r["stock"] < 10} - {r["product_id"] for r in db["shipments"]}),
        ("customers", lambda: asked("customer")), ("employees", lambda: asked("employee")), ("store_orders", lambda: asked("order")),
    ]
    want = []
    for number, (table, ids) in enumerate(steps, start=1):
        effects, db = _delete(db, table, ids())
        want += [(number, *e) for e in effects]
    assert got == sorted(want)
    for path in tmp_path.iterdir():
        rows = spark.read.parquet(str(path))
        assert sorted(map(str, map(tuple, rows.collect()))) == sorted(str(tuple(r[c] for c in rows.columns)) for r in db[path.name])


def test_refused_deletion_changes_nothing(spark):
    db = {
        "products": spark.createDataFrame([(1, 5), (2, 5), (3, None)], "product_id long, supplier_id long"),
        "suppliers": spark.createDataFrame([(5,), (6,)], "supplier_id long"),
        "shipments": spark.createDataFrame([(1, 2), (2, 2), (3, None)], "shipment_id long, product_id long"),
    }
    effects, changed = delete_rows(db, "suppliers", spark.createDataFrame([(5,), (None,), (9,)], "id long"))
    assert [tuple(r) for r in effects.collect()] == [("products", 2, "blocked")] and changed == {}
    effects, changed = delete_rows(db, "suppliers", spark.createDataFrame([(6,), (6,)], "id long"))
    assert [tuple(r) for r in effects.collect()] == [("suppliers", 6, "deleted")] and list(changed) == ["suppliers"]
