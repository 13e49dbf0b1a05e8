"""The stream of outlet orders, cut into files at random, against all orders at once; all rows are made up."""

import random
from datetime import datetime, timedelta

from innledger.sources.schemas import TABLE_SCHEMAS
from innledger.streaming import sittings

from .helpers import bag
from .rows import D, frame


def test_any_order_and_restarts_give_the_same_sittings(spark, tmp_path):
    rng = random.Random(4)
    start = datetime(2025, 1, 1)
    orders = [dict(bill_no="b", code=rng.choice(["res ", "BAR"]), room_no=rng.choice(["101", "102"]), total=D(i), bill_ts=start + timedelta(minutes=20 * i))
              for i in range(0, 600, 3) if rng.random() < 0.7]
    orders.append(dict(orders[0]))
    late = [orders.pop(3), orders.pop(40)]
    files = [orders[:50], orders[50:90] + orders[:1], orders[90:] + late]
    source, table = tmp_path / "bills", f"{tmp_path}/sittings"
    source.mkdir()
    open_sittings = []
    for part in files:  # the stream ends and starts again after each file
        frame(spark, "bills", part).coalesce(1).write.mode("append").parquet(str(source))
        sittings.run_live_sittings(spark, spark.readStream.schema(TABLE_SCHEMAS["bills"]).parquet(str(source)), table, f"{tmp_path}/checkpoint")
        open_sittings.append(sittings.read_parts(spark, table, "open").count())
    whole = sittings.join_sittings(sittings.outlet_orders(frame(spark, "bills", sum(files, []))))
    assert bag(sittings.read_sittings(spark, table).collect()) == bag(whole.collect())
    assert sittings.read_parts(spark, table, "late").count() == 4  # the repeats of the first order, and two more
    assert max(open_sittings) < whole.count() / 3  # finished sittings are not carried on


def test_a_batch_that_runs_twice_counts_once(spark, tmp_path):
    """A complete folder of the same batch, as a restart after a failure leaves it."""
    bills = frame(spark, "bills", [dict(bill_no="b", code="RES", room_no="1", total=D(5), bill_ts=datetime(2025, 1, 1, 12))])
    bills.write.parquet(f"{tmp_path}/bills")
    for checkpoint in "ab":  # a lost checkpoint starts again with the first batch
        sittings.run_live_sittings(spark, spark.readStream.schema(TABLE_SCHEMAS["bills"]).parquet(f"{tmp_path}/bills"), f"{tmp_path}/t", f"{tmp_path}/{checkpoint}")
    assert [r.orders for r in sittings.read_sittings(spark, f"{tmp_path}/t").collect()] == [1]
