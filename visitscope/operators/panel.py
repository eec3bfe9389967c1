"""Panel analyses: retention, churn, growth over the same users, brands with common visitors, respondent weights, a forecast.

Users are reduced to one row each before they are compared, with an array of months or brands whose length
is bounded by the calendar or by the brand table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visitscope.functions.periods import as_date, in_range, month_index, month_of, year_range


def has_data(min_days: int) -> Column:
    """Whether a row of user_days reaches ``min_days`` days of data (NULL does not)."""
    return F.coalesce(F.col("days_data") >= F.lit(min_days), F.lit(False))


def panel_cohort_retention(user_days: DataFrame, min_days: int = 15) -> DataFrame:
    """Users by first active month, and how many of them are active again in each later month.

    Every cohort has one row per month up to the latest month in which anyone is active.
    """
    active = user_days.where(has_data(min_days) & F.col("visit_month").isNotNull())
    last = active.agg(F.max(month_index("visit_month"))).scalar()
    months = active.groupBy("user_id").agg(F.collect_set(month_of("visit_month")).alias("_months"))
    counts = (
        months.select(F.array_min("_months").alias("cohort_month"), F.explode("_months").alias("_month"))
        .groupBy("cohort_month", (month_index("_month") - month_index("cohort_month")).alias("_since"))
        .agg(F.count(F.lit(1)).alias("_users"))
    )
    by_cohort = counts.groupBy("cohort_month").agg(
        F.map_from_entries(F.collect_list(F.struct("_since", "_users"))).alias("_users")
    )
    ages = F.sequence(F.lit(0).cast("long"), F.col("_last") - month_index("cohort_month"))
    rows = by_cohort.withColumn("_last", last).select("cohort_month", "_users", F.explode(ages).alias("months_since"))
    return rows.select(
        "cohort_month", "months_since",
        F.try_element_at("_users", F.lit(0).cast("long")).alias("cohort_users"),
        F.coalesce(F.try_element_at("_users", F.col("months_since")), F.lit(0).cast("long")).alias("retained_users"),
    ).withColumn("retention", F.col("retained_users").cast("double") / F.col("cohort_users"))


def same_panel_brand_growth(visits: DataFrame, user_days: DataFrame, year: int = 2019, min_days: int = 15) -> DataFrame:
    """Each brand's monthly visits against the year before, counted over users active in both months.

    ``panel_users`` is the number of those users; ``growth`` is NULL without visits the year before.
    """
    start, end = year_range(year)
    month = F.col("visit_month")

    def by_later_month(rows: DataFrame) -> DataFrame:
        """Rows of both years under the month of the later one."""
        kept = rows.where(in_range("visit_month", (year_range(year - 1)[0], end)) & (F.dayofmonth(month) == 1))
        moved = F.when(month < F.lit(start), F.add_months(month, 12)).otherwise(month)
        return kept.withColumn("_earlier", month < F.lit(start)).withColumn("visit_month", moved)

    panel = (
        by_later_month(user_days.where(has_data(min_days)))
        .groupBy("user_id", "visit_month")
        .agg(F.min("_earlier").alias("_first"), F.max("_earlier").alias("_last"))
        .where(F.col("_first") != F.col("_last"))
        .select("user_id", "visit_month")
    )
    sizes = panel.groupBy("visit_month").agg(F.count(F.lit(1)).alias("panel_users"))
    counts = (
        by_later_month(visits.select("user_id", "brand", "visit_month"))
        .join(panel, ["user_id", "visit_month"])
        .groupBy("brand", "visit_month")
        .agg(F.count_if(~F.col("_earlier")).alias("visits"), F.count_if("_earlier").alias("visits_year_before"))
    )
    before = F.col("visits_year_before")
    return counts.join(sizes, "visit_month").select(
        "brand", "visit_month", "panel_users", "visits", "visits_year_before",
        F.when(before > 0, F.col("visits").cast("double") / before - 1).alias("growth"),
    )


def brand_shared_visitors(visits: DataFrame, brands: DataFrame, market: str = "LSR", year: int = 2019,
                          n: int = 10) -> DataFrame:
    """For every brand of a market, the ``n`` others that most of its visitors of one year also visited.

    Users with the same set of brands are counted together, so pairs are made once per set.
    """
    listed = brands.where(F.col("market") == F.lit(market)).select("brand")
    visitors = visits.where(in_range("visit_month", year_range(year)) & F.col("user_id").isNotNull())
    sets = (
        visitors.select("user_id", "brand").join(listed, "brand", "left_semi")
        .groupBy("user_id").agg(F.sort_array(F.collect_set("brand")).alias("_brands"))
        .groupBy("_brands").agg(F.count(F.lit(1)).alias("_users"))
    )
    # A brand with itself gives its own visitors.
    pairs = (
        sets.select("_brands", "_users", F.explode("_brands").alias("_a"))
        .select("_users", "_a", F.explode(F.filter("_brands", lambda b: b >= F.col("_a"))).alias("_b"))
        .groupBy("_a", "_b").agg(F.sum("_users").alias("shared_users"))
    )
    a, b = F.col("_a"), F.col("_b")
    there = F.struct(a.alias("brand"), b.alias("other_brand"))
    back = F.struct(b.alias("brand"), a.alias("other_brand"))
    both = pairs.select("shared_users", F.explode(F.when(a == b, F.array(there)).otherwise(F.array(there, back))).alias("_p"))
    own = F.max(F.when(F.col("brand") == F.col("other_brand"), F.col("shared_users")))
    rows = (
        both.select("_p.*", "shared_users")
        .withColumn("users", own.over(Window.partitionBy("brand")))
        .withColumn("other_users", own.over(Window.partitionBy("other_brand")))
        .where(F.col("brand") != F.col("other_brand"))
        .withColumn("_all", sets.agg(F.sum("_users")).scalar())
    )
    order = Window.partitionBy("brand").orderBy(F.desc("shared_users"), "other_brand")
    double = lambda c: F.col(c).cast("double")
    return rows.withColumn("position", F.row_number().over(order).cast("long")).where(F.col("position") <= n).select(
        "brand", "position", "other_brand", "shared_users", "users", "other_users",
        (double("shared_users") * double("_all") / (double("users") * double("other_users"))).alias("lift"),
    )


def raked_weights(cells: dict[tuple, tuple[int, int]], rounds: int) -> dict[tuple, float]:
    """A weight per cell so that respondents add up to the panel along each side of the cells in turn.

    ``cells`` gives the panel users and respondents of each pair of values; cells without respondents get
    no weight.
    """
    weights = {cell: 1.0 for cell, (_, respondents) in cells.items() if respondents}
    for _ in range(rounds):
        for side in (0, 1):
            for value in {cell[side] for cell in weights}:
                inside = [cell for cell in weights if cell[side] == value]
                wanted = sum(users for cell, (users, _) in cells.items() if cell[side] == value)
                factor = wanted / sum(weights[cell] * cells[cell][1] for cell in inside)
                for cell in inside:
                    weights[cell] *= factor
    return weights


def respondent_panel_weights(user_days: DataFrame, devices: DataFrame, responses: DataFrame,
                             month: dt.date | str = dt.date(2019, 11, 1), min_days: int = 15,
                             rounds: int = 20) -> DataFrame:
    """Weights that make a month's survey respondents mirror the panel by platform and days of data.

    Users of the same platform and activity weigh the same, so only the counts of those few cells are
    brought together to find the weights.  A user without a device is on platform 'none'.
    """
    month = F.lit(as_date(month))
    panel = user_days.where(F.col("visit_month") == month).groupBy("user_id").agg(F.max(has_data(min_days)).alias("active"))
    platforms = devices.groupBy("user_id").agg(F.min("platform").alias("_platform"))
    answered = responses.where(F.col("survey_month") == month).select("user_id", F.lit(True).alias("_answered")).distinct()
    people = (
        panel.join(platforms, "user_id", "left").join(answered, "user_id", "left")
        .select("user_id", F.coalesce("_platform", F.lit("none")).alias("platform"), "active", "_answered")
    )
    counts = people.groupBy("platform", "active").agg(F.count(F.lit(1)).alias("users"), F.count("_answered").alias("respondents"))
    cells = {(r.platform, r.active): (r.users, r.respondents) for r in counts.collect()}
    weights = [(*cell, weight) for cell, weight in raked_weights(cells, rounds).items()]
    table = user_days.sparkSession.createDataFrame(weights, "platform string, active boolean, weight double")
    return people.where("_answered").join(table, ["platform", "active"]).select("user_id", "platform", "active", "weight")


def brand_visit_forecast(visits: DataFrame, start: dt.date | str = dt.date(2019, 12, 30), weeks: int = 4,
                         recent: int = 8, known: int = 52) -> DataFrame:
    """Expected visits of every known brand in each of the ``weeks`` weeks from Monday ``start``.

    A brand keeps its share of all visits over the last ``known`` weeks, while the panel keeps its mean size
    over the last ``recent`` weeks: few visits a week say little about a small brand, but all brands
    together tell how large the panel is now.  Only visits of weeks before ``start`` are used.
    """
    start = as_date(start)
    since = lambda n: F.col("visit_week") >= F.lit(start - dt.timedelta(weeks=n))
    brands = (
        visits.where(F.col("brand").isNotNull() & (F.col("visit_week") < F.lit(start)))
        .groupBy("brand")
        .agg(F.count_if(since(known)).alias("_mine"), F.count_if(since(recent)).alias("_recent"))
    )
    panel = brands.agg(F.sum("_mine").alias("_all"), (F.sum("_recent") / F.lit(float(recent))).alias("_level"))
    share = F.coalesce(F.try_divide(F.col("_mine").cast("double"), F.col("_all")), F.lit(0.0))
    ahead = F.array(*[F.lit(start + dt.timedelta(weeks=i)) for i in range(weeks)])
    return brands.crossJoin(F.broadcast(panel)).select(  # the panel is one row
        "brand", F.explode(ahead).alias("visit_week"), (share * F.col("_level")).alias("visits_forecast")
    )


def user_churn_curve(user_days: DataFrame, min_days: int = 15) -> DataFrame:
    """The share of users still active after each number of months, counting those who have not left yet.

    A user with at least ``min_days`` days of data in a month is active in it; tenure runs from the first to the
    last active month, pauses included.  Users active in the panel's latest month are still there: they count
    among those at risk up to their tenure, but not as lost.
    """
    active = user_days.where(F.col("days_data") >= min_days).select("user_id", month_index("visit_month").alias("_month"))
    users = active.groupBy("user_id").agg(F.min("_month").alias("_first"), F.max("_month").alias("_last"))
    latest = users.agg(F.max("_last").alias("_latest"))
    ended = users.crossJoin(F.broadcast(latest)).groupBy((F.col("_last") - F.col("_first") + 1).alias("tenure_months")).agg(  # one row
        F.count(F.lit(1)).alias("_users"), F.count_if(F.col("_last") < F.col("_latest")).alias("_left")
    )
    # From here on there is one row per month of tenure.
    longest = ended.agg(F.max("tenure_months").alias("_longest")).where("_longest IS NOT NULL")
    tenures = longest.select(F.explode(F.sequence(F.lit(1).cast("long"), "_longest")).alias("tenure_months"))
    curve = tenures.join(ended, "tenure_months", "left").na.fill(0)
    later = Window.orderBy("tenure_months").rowsBetween(0, Window.unboundedFollowing)
    earlier = Window.orderBy("tenure_months").rowsBetween(Window.unboundedPreceding, 0)
    stay = 1 - F.col("left_users") / F.col("at_risk")
    return curve.select("tenure_months", F.sum("_users").over(later).alias("at_risk"), F.col("_left").alias("left_users")).withColumn(
        "survival", F.product(stay).over(earlier)
    )


def frequent_brand_sets(visits: DataFrame, brands: DataFrame, market: str = "LSR", year: int = 2019, min_share: float = 0.1,
                        min_users: int = 20) -> DataFrame:
    """Groups of two or more brands of one market that enough of its visitors have all been to within a year."""
    listed = brands.where(F.col("market") == market).select("brand")
    baskets = (
        visits.where(in_range("visit_month", year_range(year))).join(listed, "brand", "left_semi")
        .groupBy("user_id").agg(F.collect_set("brand").alias("brands")).select("brands").checkpoint()
    )
    users = baskets.count()
    support = max(min_share, min_users / max(1, users)) * (1 - 1e-9)
    if support > 1:
        found = baskets.sparkSession.createDataFrame([], "items array<string>, freq long")
    else:
        found = FPGrowth(itemsCol="brands", minSupport=support).fit(baskets).freqItemsets
    share = F.col("freq").cast("double") / F.lit(float(max(1, users)))
    rows = found.where(F.size("items") > 1).select(F.array_sort("items").alias("brands"), F.col("freq").alias("users"), share.alias("share"))
    return rows.where((F.col("users") >= min_users) & (F.col("share") >= min_share))


# Equivalent SQL (DuckDB) for the reports above, over views named after the
# input tables.  ``{name}`` placeholders take rendered parameter literals.

PANEL_COHORT_RETENTION_SQL = """
WITH active AS (SELECT DISTINCT user_id, CAST(date_trunc('month', visit_month) AS DATE) AS m
                FROM user_days WHERE days_data >= {min_days} AND visit_month IS NOT NULL),
     cohorts AS (SELECT user_id, min(m) AS cohort_month FROM active GROUP BY user_id),
     sizes AS (SELECT cohort_month, count(*) AS cohort_users FROM cohorts GROUP BY cohort_month),
     ages AS (SELECT cohort_month, cohort_users, unnest(range(0, 1 + date_diff('month', cohort_month,
                     (SELECT max(m) FROM active)))) AS months_since FROM sizes)
SELECT g.cohort_month, g.months_since, g.cohort_users, count(a.user_id) AS retained_users,
       CAST(count(a.user_id) AS DOUBLE) / g.cohort_users AS retention
FROM ages g LEFT JOIN (cohorts c JOIN active a ON a.user_id = c.user_id)
  ON c.cohort_month = g.cohort_month AND date_diff('month', c.cohort_month, a.m) = g.months_since
GROUP BY g.cohort_month, g.months_since, g.cohort_users"""

SAME_PANEL_BRAND_GROWTH_SQL = """
WITH days AS (SELECT DISTINCT user_id, visit_month AS m FROM user_days WHERE days_data >= {min_days}),
     panel AS (SELECT a.user_id, a.m, CAST(a.m - INTERVAL 1 YEAR AS DATE) AS m0
               FROM days a JOIN days b ON a.user_id = b.user_id AND b.m = a.m - INTERVAL 1 YEAR
               WHERE year(a.m) = {year}),
     counted AS (SELECT v.brand, p.m, count(*) FILTER (WHERE v.visit_month = p.m) AS now,
                        count(*) FILTER (WHERE v.visit_month = p.m0) AS before
                 FROM panel p JOIN visits v ON v.user_id = p.user_id AND v.visit_month IN (p.m, p.m0)
                 GROUP BY v.brand, p.m)
SELECT brand, m AS visit_month, (SELECT count(*) FROM panel WHERE panel.m = counted.m) AS panel_users,
       now AS visits, before AS visits_year_before, CAST(now AS DOUBLE) / nullif(before, 0) - 1 AS growth
FROM counted"""

BRAND_SHARED_VISITORS_SQL = """
WITH seen AS (SELECT DISTINCT user_id, brand FROM visits
              WHERE year(visit_month) = {year} AND brand IN (SELECT brand FROM brands WHERE market = {market})),
     sizes AS (SELECT brand, count(*) AS users FROM seen GROUP BY brand),
     shared AS (SELECT a.brand, b.brand AS other_brand, count(*) AS n
                FROM seen a JOIN seen b ON a.user_id = b.user_id AND a.brand <> b.brand GROUP BY ALL)
SELECT s.brand, row_number() OVER (PARTITION BY s.brand ORDER BY s.n DESC, s.other_brand) AS position, s.other_brand,
       s.n AS shared_users, x.users, y.users AS other_users,
       CAST(s.n AS DOUBLE) * (SELECT count(DISTINCT user_id) FROM seen) / (CAST(x.users AS DOUBLE) * y.users) AS lift
FROM shared s JOIN sizes x ON x.brand = s.brand JOIN sizes y ON y.brand = s.other_brand
QUALIFY position <= {n}"""


USER_CHURN_CURVE_SQL = """
WITH active AS (SELECT DISTINCT user_id, year(visit_month) * 12 + month(visit_month) AS m FROM user_days WHERE days_data >= {min_days}),
     users AS (SELECT user_id, max(m) - min(m) + 1 AS tenure, max(m) < (SELECT max(m) FROM active) AS gone FROM active GROUP BY user_id),
     steps AS (SELECT unnest(range(1, 1 + (SELECT max(tenure) FROM users))) AS tenure_months),
     counted AS (SELECT tenure_months, (SELECT count(*) FROM users WHERE tenure >= tenure_months) AS at_risk,
                        (SELECT count(*) FROM users WHERE tenure = tenure_months AND gone) AS left_users FROM steps)
SELECT tenure_months, at_risk, left_users,
       product(1 - left_users / at_risk) OVER (ORDER BY tenure_months) AS survival
FROM counted"""
