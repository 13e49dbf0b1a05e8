"""Two made-up streams of room charges, cut into files, against both tables at once."""

import random
from datetime import datetime, timedelta

from innledger.sources.schemas import TABLE_SCHEMAS
from innledger.streaming import charge_check

from .helpers import bag
from .rows import frame


def test_reports_follow_late_charges_and_restarts(spark, tmp_path):
    rng = random.Random(6)
    charge = lambda day, room, **other: dict(room_no=room, bill_ts=datetime(2025, 1, 1, 23) + timedelta(days=day), bill_no="b", code="RC", guest_id=1, master_bill_id=1, **other)
    every = [(day, room, rng.choice(["both", "both", "posting", "night"])) for day in range(30) for room in ("101", "102")]
    postings = [[charge(d, r) for d, r, s in every if s != "night" and d // 10 == k] for k in range(3)]
    nights = [[charge(d, r) for d, r, s in every if s != "posting" and d // 10 == k] for k in range(3)]
    moved = [(d, r) for d, r, s in every if s == "both" and d < 3]
    # Charges of the first nights come last: some complete a reported night, some repeat a complete one or come alone.
    nights[2] += [row for row in nights[0] if row["bill_ts"].day <= 3]
    nights[0] = [row for row in nights[0] if row["bill_ts"].day > 3]
    postings[2] += [charge(4, "101"), charge(1, "late"), charge(1, " ")]
    folders = {"bills": tmp_path / "bills", "bill_nights": tmp_path / "nights"}
    for folder in folders.values():
        folder.mkdir()
    stream = lambda: charge_check.night_charges(*(spark.readStream.schema(TABLE_SCHEMAS[n]).parquet(str(f)) for n, f in folders.items()))
    table, reported = f"{tmp_path}/table", []
    for some in zip(postings, nights):  # the stream ends and starts again after each pair of files
        for (name, folder), rows in zip(folders.items(), some):
            frame(spark, name, rows).coalesce(1).write.mode("append").parquet(str(folder))
        charge_check.run_live_charge_check(spark, stream(), table, f"{tmp_path}/checkpoint")
        reported.append({(r.room_no, r.night) for r in charge_check.read_reports(spark, table).collect()})
    whole = spark.read.schema(TABLE_SCHEMAS["bills"]).parquet(str(folders["bills"])), spark.read.schema(TABLE_SCHEMAS["bill_nights"]).parquet(str(folders["bill_nights"]))
    expected = charge_check._with_source(charge_check._sum(charge_check.night_charges(*whole)).filter(charge_check._one_sided()))
    found = charge_check.read_one_sided_nights(spark, table).collect()
    assert bag(found) == bag(expected.collect()) and found
    assert len(moved) > 0 and reported[0] - reported[2]  # reports were withdrawn
    last = max(r.night for r in found)
    settled = datetime(2025, 1, 30).date() - charge_check.WAIT
    assert reported[2] == {(r.room_no, r.night) for r in found if r.night <= settled} and last > settled
    rows = charge_check.read_reports(spark, table)
    assert rows.count() == rows.select("room_no", "night").distinct().count()
