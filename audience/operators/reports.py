"""Audience reports that join membership with supporter profiles and giving.

Both reports aggregate the large side *before* joining: giving is reduced to
one row per (tenant, supporter, currency), so a supporter who sits in many
segments multiplies one summary row, never their individual gifts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audience.functions.columns import KEY, SEG, is_live, is_true


def live_members(membership: DataFrame) -> DataFrame:
    return membership.where(is_live("deleted")).select(*KEY).distinct()


def segment_reach(membership: DataFrame, supporters: DataFrame) -> DataFrame:
    """Per segment: live members, those with an e-mail, those who can be e-mailed.

    ``reachable`` members have a non-blank e-mail and ``email_opt_in`` true;
    ``distinct_emails`` counts their addresses after trimming and lower-casing,
    since two supporters may share one address. Deleted profiles have no e-mail.
    """
    email = F.lower(F.trim(F.col("email")))
    profile = supporters.where(is_live("deleted")).select(
        "supporter_id",
        F.when(email != "", email).alias("_email"),
        is_true("email_opt_in").alias("_opt_in"))
    joined = live_members(membership).join(profile, "supporter_id", "left")
    reachable = F.col("_email").isNotNull() & F.col("_opt_in")
    return (joined.groupBy(*SEG)
            .agg(F.count(F.lit(1)).cast("bigint").alias("live_members"),
                 F.count("_email").cast("bigint").alias("with_email"),
                 F.count(F.when(reachable, F.lit(1))).cast("bigint").alias("reachable"),
                 F.countDistinct(F.when(reachable, F.col("_email"))).cast("bigint")
                 .alias("distinct_emails")))


def segment_giving(membership: DataFrame, gifts: DataFrame) -> DataFrame:
    """Succeeded giving of each segment's live members to the segment's tenant, per currency.

    Gifts loaded twice (same ``gift_id``) count once; status and currency are
    compared trimmed and case-folded; anonymous gifts and gifts without an
    amount are left out.
    """
    ok = (gifts.where((F.lower(F.trim("status")) == "succeeded") & F.col("supporter_id").isNotNull()
                      & F.col("amount").isNotNull())
          .dropDuplicates(["gift_id"])
          .groupBy("nonprofit_id", "supporter_id", F.upper(F.trim("currency")).alias("currency"))
          .agg(F.count(F.lit(1)).alias("_gifts"), F.sum("amount").alias("_amount"),
               F.max("gifted_at").alias("_last")))
    return (live_members(membership).join(ok, ["nonprofit_id", "supporter_id"])
            .groupBy(*SEG, "currency")
            .agg(F.count(F.lit(1)).cast("bigint").alias("donors"),
                 F.sum("_gifts").cast("bigint").alias("gifts"),
                 F.sum("_amount").cast("decimal(28,2)").alias("amount"),
                 F.max("_last").alias("last_gift_at")))


# -- reference SQL (DuckDB) ---------------------------------------------------------

# Entries of a sketch as a power of two: at most 128 KB a segment, and about 1 % error.
SKETCH_POWER = 14


def member_sketches(membership: DataFrame) -> DataFrame:
    """A theta sketch of each segment's live members, of limited size however many there are."""
    return (membership.where(is_live("deleted")).groupBy(*SEG)
            .agg(F.theta_sketch_agg("supporter_id", SKETCH_POWER).alias("members")))


def audience_churn(sketches: DataFrame, states: int) -> DataFrame:
    """How many members each segment kept, gained and lost between any two of its states.

    ``sketches`` has :func:`member_sketches` of each state, numbered from 0 in
    the column ``state``. All counts are estimates; segments smaller than a
    sketch are counted exactly.
    """
    pairs = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for j in range(states) for i in range(j)])
    # One sketch for each state at most.
    by_state = sketches.groupBy(*SEG).agg(F.map_from_entries(F.collect_list(F.struct("state", "members"))).alias("by"))
    rows = by_state.select(*SEG, "by", F.explode(pairs).alias("p")).select(
        *SEG, F.col("p.i").cast("bigint").alias("from_run"), F.col("p.j").cast("bigint").alias("to_run"),
        F.try_element_at("by", F.col("p.i")).alias("a"), F.try_element_at("by", F.col("p.j")).alias("b"))

    def among(both, one, other):
        count = F.when(F.col("a").isNull(), other).when(F.col("b").isNull(), one).otherwise(F.theta_sketch_estimate(both))
        return count.cast("bigint")

    zero, a, b = F.lit(0), F.theta_sketch_estimate("a"), F.theta_sketch_estimate("b")
    return rows.where("a IS NOT NULL OR b IS NOT NULL").select(
        *SEG, "from_run", "to_run", among(F.theta_intersection("a", "b"), zero, zero).alias("stayed"),
        among(F.theta_difference("b", "a"), zero, b).alias("joined"),
        among(F.theta_difference("a", "b"), a, zero).alias("departed"))


SEGMENT_REACH_SQL = """
WITH live AS (SELECT DISTINCT nonprofit_id, segment_id, supporter_id FROM membership_read
              WHERE COALESCE(deleted, false) = false),
     p AS (SELECT supporter_id, NULLIF(lower(trim(email)), '') AS e,
                  COALESCE(email_opt_in, false) AS opt FROM supporters
           WHERE NOT COALESCE(deleted, false))
SELECT l.nonprofit_id, l.segment_id, count(*) AS live_members, count(p.e) AS with_email,
       count(*) FILTER (WHERE p.e IS NOT NULL AND p.opt) AS reachable,
       count(DISTINCT CASE WHEN p.e IS NOT NULL AND p.opt THEN p.e END) AS distinct_emails
FROM live l LEFT JOIN p ON p.supporter_id = l.supporter_id
GROUP BY 1, 2
"""

SEGMENT_GIVING_SQL = """
WITH g AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY gift_id) AS k FROM gifts)
           WHERE k = 1),
     ok AS (SELECT nonprofit_id, supporter_id, upper(trim(currency)) AS currency,
                   count(*) AS n, sum(amount) AS total, max(gifted_at) AS last
            FROM g WHERE lower(trim(status)) = 'succeeded' AND supporter_id IS NOT NULL
                     AND amount IS NOT NULL
            GROUP BY 1, 2, 3),
     live AS (SELECT DISTINCT nonprofit_id, segment_id, supporter_id FROM membership_read
              WHERE COALESCE(deleted, false) = false)
SELECT l.nonprofit_id, l.segment_id, ok.currency, count(*) AS donors, sum(ok.n) AS gifts,
       CAST(sum(ok.total) AS DECIMAL(28, 2)) AS amount,
       CAST(max(ok.last) AS TIMESTAMP) AS last_gift_at
FROM live l JOIN ok ON ok.nonprofit_id = l.nonprofit_id AND ok.supporter_id = l.supporter_id
GROUP BY 1, 2, 3
"""
