"""Customer requests that hang together in very large numbers, decided across tasks.

A request depends on earlier ones through its customer and through the email and phone it
writes. Replaying them in order needs all of them in one task. Here every round looks at all
requests at once and decides those whose outcome no longer depends on an open one:

* A customer *may* hold a value from any write that is applied or open until the next applied
  request for that customer, and *surely* holds it from an applied write until the next
  request that is applied or open.
* A write is accepted once nobody else may hold its values, and refused as soon as somebody
  else surely does. Whether the customer exists is bounded in the same way.

The earliest open request is always decided, so rounds end with the outcomes of a replay in
order. How many rounds it takes depends on how long a chain of requests waits for one
another, not on how many there are: a thousand adds under one email take two rounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopledger import schema
from shopledger.functions.ids import sequential_ids
from shopledger.functions.prefix import passing
from shopledger.session import checkpoint_dir

FIELDS = ["name", "email", "phone", "city"]
UNIQUE = ["email", "phone"]
SPAN = 100_000

DELETE, CREATE, OPEN = "action = 'delete'", "action IN ('add', 'insert')", "applied IS NULL"


def _fault() -> Column:
    """The first rule that a request breaks whatever other requests do, or NULL."""
    faults = []
    for f in FIELDS:
        limit = schema.table("customers").column(f).max_length
        faults.append(F.when(F.col(f).isNull(), F.lit(f"not_null:{f}")).when(F.length(f) > limit, F.lit(f"too_long:{f}")))
    kept = F.when(F.col("request_id") < F.col("ordered_until"), F.lit("has_orders"))
    return F.when(F.expr(DELETE), kept).otherwise(F.coalesce(*faults))


def _look(events: DataFrame, span: int) -> DataFrame:
    """Requests with what is sure and what may be when their turn comes: ``alive_*`` (their
    customer exists), ``email_*`` and ``phone_*`` (another customer holds the value)."""
    is_delete, is_create, is_open = F.expr(DELETE), F.expr(CREATE), F.expr(OPEN)
    applied = F.coalesce("applied", F.lit(False))
    marks = events.withColumns({
        "a": F.when(applied, 2 * F.col("at") + F.when(is_delete, 0).otherwise(1)),
        "d": F.when(is_open & is_delete, F.col("at")),
        "c": F.when(is_open & is_create, F.col("at")),
        "n": F.when(applied, F.col("at")),
        "o": F.when(applied | is_open, F.col("at")),
    })
    marks = passing(marks, ["customer_id"], "at", {"last": ("max", "a"), "killer": ("max", "d"), "maker": ("max", "c")}, span)
    marks = passing(marks, ["customer_id"], "at", {"next_applied": ("min", "n"), "next_any": ("min", "o")}, span, backward=True)
    marks = marks.drop("a", "d", "c", "n", "o").checkpoint()

    step = lambda at, may, sure, asks: F.struct(at.alias("at"), may.cast("long").alias("may"), sure.cast("long").alias("sure"), asks.alias("asks"))
    may, sure, zero = (applied | is_open).cast("int"), applied.cast("int"), F.lit(0)
    steps = F.array(step(F.col("at"), may, sure, F.lit(1)), step(F.col("next_applied"), -may, zero, zero), step(F.col("next_any"), zero, -sure, zero))
    values = F.array(*(F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in UNIQUE))
    held = (
        marks.where(f"NOT {DELETE}").select("customer_id", F.explode(values).alias("v"), steps.alias("steps"))
        .where("v.value IS NOT NULL").select("customer_id", "v.*", F.explode("steps").alias("s")).select("customer_id", "field", "value", "s.*")
        .where("at IS NOT NULL")
    )
    sums = [F.sum("may").alias("may"), F.sum("sure").alias("sure")]
    total = passing(held.groupBy("field", "value", "at").agg(*sums), ["field", "value"], "at",
                    {"all_may": ("sum", "may"), "all_sure": ("sum", "sure")}, span)
    own = passing(held.groupBy("field", "value", "customer_id", "at").agg(*sums, F.max("asks").alias("asks")), ["field", "value", "customer_id"], "at",
                  {"own_may": ("sum", "may"), "own_sure": ("sum", "sure")}, span)
    asked = own.where("asks = 1 AND at > 0").drop("may", "sure").join(total.drop("may", "sure"), ["field", "value", "at"])
    others = asked.groupBy("at").agg(*(
        F.max(F.when(F.col("field") == f, F.col(f"all_{k}") > F.col(f"own_{k}"))).alias(f"{f}_{k}") for f in UNIQUE for k in ("may", "sure")))

    was_alive, since = F.coalesce(F.col("last") % 2 == 1, F.lit(False)), F.coalesce(F.floor(F.col("last") / 2), F.lit(-1))
    requests = marks.where("at > 0").join(others, "at", "left").fillna(False, [f"{f}_{k}" for f in UNIQUE for k in ("may", "sure")])
    return requests.withColumns({
        "alive_sure": was_alive & (F.coalesce("killer", F.lit(-1)) <= since),
        "alive_may": was_alive | (F.coalesce("maker", F.lit(-1)) > since),
    })


def _decision() -> Column:
    is_delete, is_create = F.expr(DELETE), F.expr(CREATE)
    taken_may, taken_sure = F.col("email_may") | F.col("phone_may"), F.col("email_sure") | F.col("phone_sure")
    yes, no = F.lit(True), F.lit(False)
    return (
        F.when(is_delete, F.when(F.col("alive_sure"), yes).when(~F.col("alive_may"), no))
        .when(taken_sure, no)
        .when(is_create, F.when(F.col("alive_sure"), no).when(~F.col("alive_may") & ~taken_may, yes))
        .otherwise(F.when(~F.col("alive_may"), no).when(F.col("alive_sure") & ~taken_may, yes))
    )


def _outcome() -> Column:
    is_delete, is_create = F.expr(DELETE), F.expr(CREATE)
    refused = lambda reason: F.concat(F.lit("refused:"), reason)
    return (
        F.when(~is_create & ~F.col("alive_sure"), F.lit("unknown"))
        .when(is_create & F.col("alive_sure"), refused(F.lit("taken:customer_id")))
        .when(F.col("fault").isNotNull(), refused(F.col("fault")))
        .when(~is_delete & F.col("email_sure"), refused(F.lit("unique:email")))
        .when(~is_delete & F.col("phone_sure"), refused(F.lit("unique:phone")))
        .otherwise(F.lit("applied"))
    )


def settle_in_rounds(customers: DataFrame, requests: DataFrame, ordered: DataFrame, span: int = SPAN) -> tuple[DataFrame, DataFrame]:
    """Apply ``requests`` (request_id, action, customer_id, fields) in request_id order to
    ``customers`` (customer_id, fields). ``ordered`` (customer_id, ordered_until) names the
    customers with orders and the request that removes the last one. Returns (customers
    afterwards, outcome per request)."""
    checkpoint_dir(customers.sparkSession)
    numbered = sequential_ids(requests, ["request_id"], "at").join(ordered, "customer_id", "left")
    numbered = numbered.withColumn("fault", _fault()).withColumn("applied", F.when(F.col("fault").isNotNull(), F.lit(False)))
    given = customers.select("customer_id", *FIELDS, F.lit(0).cast("long").alias("at"), F.lit("given").alias("action"), F.lit(True).alias("applied"))
    events = numbered.drop("ordered_until").unionByName(given, allowMissingColumns=True).checkpoint()
    columns = events.columns
    while not events.where(OPEN).isEmpty():
        decided = _look(events, span).withColumn("applied", F.coalesce("applied", _decision()))
        events = decided.select(*columns).unionByName(events.where("at = 0")).checkpoint()
    outcomes = _look(events, span).select("request_id", "action", "customer_id", _outcome().alias("outcome"))
    last = events.where("applied").groupBy("customer_id").agg(F.max_by(F.struct("action", *FIELDS), "at").alias("row"))
    return last.where("row.action <> 'delete'").select("customer_id", *(f"row.{f}" for f in FIELDS)), outcomes
