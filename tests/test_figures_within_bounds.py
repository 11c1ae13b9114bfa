"""Jobs whose figures may differ a little: the split of revenue changes and the revenue forecast."""

from __future__ import annotations

from tests.conftest import dec, duck, ts
from tillroll import schemas
from tillroll.plans.forecasts import daily_revenue_forecast
from tillroll.plans.sales import REVENUE_CHANGE_DRIVERS_SQL, revenue_change_drivers


def test_revenue_change_drivers_match_their_sql(spark, sf001):
    got = {r[0]: tuple(r)[1:] for r in revenue_change_drivers(spark, sf001).collect()}
    want = {r[0]: r[1:] for r in duck(sf001).execute(REVENUE_CHANGE_DRIVERS_SQL).fetchall()}
    assert got.keys() == want.keys() and got
    assert all(abs(float(a) - float(b)) <= 1 for month in got for a, b in zip(got[month], want[month], strict=True))


def test_trial_forecasts_do_not_see_the_trial(spark, tmp_path):
    def forecasts(name, trial_amount):
        amounts = [100 + 10 * (day % 7) if day < 56 else trial_amount for day in range(84)]
        start = ts("2024-01-01 12:00:00")
        rows = [(n, 1, start.replace(month=1 + n // 28, day=1 + n % 28), "Completed", dec(a), start) for n, a in enumerate(amounts)]
        spark.createDataFrame(rows, schemas.STORE_ORDERS).write.parquet(str(tmp_path / name / "store_orders.parquet"))
        return {r.report_date: (r.actual, r.forecast) for r in daily_revenue_forecast(spark, str(tmp_path / name)).collect()}

    low, high = forecasts("low", 1), forecasts("high", 999)
    trial = [day for day, (actual, _) in low.items() if actual is not None]
    assert len(low) == 56 and len(trial) == 28
    assert all(low[day][1] == high[day][1] >= 0 for day in trial)
    assert any(low[day][1] != high[day][1] for day in low if day not in trial)
