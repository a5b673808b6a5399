"""Large components of customer requests, decided in rounds, against the replay in order.
The customers and requests are made up for the test."""

import random

import pytest
from shopledger.operators import customers as feed_ops
from shopledger.operators.customer_rounds import settle_in_rounds

ROW = "customer_id long, name string, email string, phone string, city string"


def made_up(seed, people=12, requests=60):
    """Few customers, emails and phones, so that nearly every request depends on others."""
    r = random.Random(seed)
    customers = [(i, "n", f"e{i}", f"p{i}", "c") for i in range(1, people + 1)]
    feed, fresh = [], 1000
    for at in range(requests):
        action = r.choice(["add", "insert", "update", "update", "delete"])
        fresh += 1
        who = fresh if action == "add" else r.randint(1, people + 4)
        email = r.choice([None, *(f"e{i}" for i in range(1, people + 5))]) if r.random() < 0.9 else "e" * 300
        feed.append((10 * at + 5, action, who, "n", email, f"p{r.randint(1, people + 8)}", r.choice(["c", "d"])))
    orders = [(r.randint(1, people), r.choice([None, 10 * r.randint(1, requests)])) for _ in range(5)]
    return customers, feed, orders


@pytest.mark.parametrize("seed", range(3))
def test_rounds_equal_the_replay(spark, seed):
    customers, feed, orders = made_up(seed)
    given = (spark.createDataFrame(customers, ROW), spark.createDataFrame(feed, f"request_id long, action string, {ROW}"),
             spark.createDataFrame(orders, "customer_id long, deleted_by long"))
    results = [feed_ops.apply_feed(*given, max_component_rows=bound) for bound in (0, 10_000)]
    (people, outcomes), (want_people, want_outcomes) = [[sorted(df.collect()) for df in r] for r in results]
    assert outcomes == want_outcomes and len(outcomes) == len(feed)
    assert people == want_people
    assert len({o.outcome for o in outcomes}) > 4


def test_one_contested_email_takes_few_rounds(spark, monkeypatch):
    from shopledger.operators import customer_rounds

    looks = []
    look = customer_rounds._look
    monkeypatch.setattr(customer_rounds, "_look", lambda *a: looks.append(1) or look(*a))
    adds = spark.range(1, 301).selectExpr("id AS request_id", "'add' AS action", "id AS customer_id", "'n' AS name",
                                         "'same' AS email", "CONCAT('p', id) AS phone", "'c' AS city")
    people, outcomes = settle_in_rounds(spark.createDataFrame([], ROW), adds, spark.createDataFrame([], "customer_id long, ordered_until long"), span=20)
    assert [r.customer_id for r in people.collect()] == [1]
    assert {r.outcome for r in outcomes.where("request_id > 1").collect()} == {"refused:unique:email"}
    assert len(looks) == 3  # two rounds and the reasons
