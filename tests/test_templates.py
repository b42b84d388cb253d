"""Joined filters return what each of them returns alone."""

import datetime as dt
from decimal import Decimal

import pytest

from audience.operators import filters, templates
from audience.sources.tables import SCHEMAS

from builders import make_tables, member_row, supporter_row

# Each with the literals of several segments.
TEMPLATES = [
    ("SELECT supporter_id FROM supporters WHERE nonprofit_id = {} AND upper(trim(country)) = {}", [(1, "'US'"), (2, "'FR'"), (2, "'it''s'")]),
    ("select SUPPORTER_ID -- owner's note 1\nfrom gifts where amount >= {}", [(5,), (12.5,), (100,)]),
    ("SELECT supporter_id FROM gifts WHERE nonprofit_id = {} GROUP BY supporter_id HAVING count(*) >= {}", [(1, 2), (2, 1), (2, 3)]),
    ("SELECT supporter_id FROM gifts WHERE gifted_at >= TIMESTAMP '{}' AND nonprofit_id<>{}", [("2026-01-05", 1), ("2026-01-02 10:00:00", 2)]),
    ("SELECT DISTINCT g.supporter_id FROM gifts g WHERE g.nonprofit_id = {} AND g.gifted_at >= TIMESTAMP '{}'", [(1, "2026-01-05"), (2, "2026-01-02"), (2, "2026-01-07")]),
    ("SELECT max(supporter_id) AS supporter_id FROM gifts WHERE nonprofit_id = {}", [(1,), (2,), (3,)]),
    ("SELECT supporter_id FROM supporters WHERE supporter_id IN (SELECT supporter_id FROM gifts WHERE amount > {})", [(5,), (20,)]),
    ("SELECT supporter_id FROM supporters WHERE nonprofit_id = :nonprofit_id AND supporter_id % {} = 0", [(2,), (3,)]),
    ("SELECT supporter_id FROM membership_read WHERE segment_id = {} INTERSECT SELECT supporter_id FROM gifts WHERE amount > {}", [(1, 3), (2, 9)]),
    ("WITH big AS (SELECT * FROM gifts WHERE amount > {}) SELECT supporter_id FROM big", [(5,), (20,)]),
    ("SELECT s.supporter_id FROM supporters s LEFT JOIN gifts g ON g.supporter_id = s.supporter_id AND g.amount > {} WHERE g.gift_id IS NULL", [(5,), (20,)]),
]


@pytest.fixture(scope="module")
def tables(spark):
    def gift(i):
        return (i, 1 + i % 2, i % 7 or None, Decimal(3 * i % 40), "USD", "succeeded", False, "card", None,
                dt.datetime(2026, 1, 1 + i % 9, 12), dt.datetime(2026, 2, 1))

    people = [supporter_row(i, 1 + i % 3, c) for i, c in enumerate(["US", " fr", "it's", "us", None, "FR", "US", "de"])]
    members = [member_row(1, 1 + i % 2, i) for i in range(7)]
    return make_tables(spark, [], members, people).with_frames(
        gifts=spark.createDataFrame([gift(i) for i in range(30)] + [gift(4)], SCHEMAS["gifts"]))


def rows(found):
    return sorted((tuple(r) for r in found.profile.collect()), key=str)


@pytest.mark.parametrize("text, literals", TEMPLATES)
def test_joined_filters_equal_single_ones(spark, tables, monkeypatch, text, literals):
    definitions = [filters.Definition(1 + i % 2, i, text.format(*values)) for i, values in enumerate(literals)]
    together = rows(filters.evaluate(spark, tables, definitions, validate=False))
    monkeypatch.setattr(filters.templates, "split", lambda sql: None)
    alone = filters.evaluate(spark, tables, definitions, validate=False)
    assert not alone.failures and together == rows(alone) and together


@pytest.mark.parametrize("tenant", ["{}", ":nonprofit_id"])
@pytest.mark.parametrize("text", [
    "SELECT DISTINCT g.supporter_id FROM gifts g WHERE g.nonprofit_id = TENANT AND g.gifted_at >= TIMESTAMP '2026-01-0{}'",
    "SELECT supporter_id FROM gifts WHERE `nonprofit_id` = TENANT AND amount > {} GROUP BY supporter_id HAVING count(*) > 1",
])
def test_rows_meet_only_the_values_of_their_tenant(spark, tables, text, tenant):
    text = text.replace("TENANT", tenant)
    literals = [(i, i) if tenant == "{}" else (i,) for i in (1, 2, 3)]
    with filters.filter_views(tables) as views:
        query = templates.joined([(i, i, text.format(*values)) for i, values in enumerate(literals, start=1)])
        plan = spark.sql(filters._over(views, query))._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoopJoin" not in plan and "Cartesian" not in plan


def test_one_failing_filter_leaves_its_template(spark, tables):
    sql = "SELECT supporter_id FROM supporters WHERE 1 / (supporter_id - {}) < 9"
    found = filters.evaluate(spark, tables, [filters.Definition(1, i, sql.format(i)) for i in (3, 20, 21, 22, 23)])
    assert {k: f.problem for k, f in found.failures.items()} == {(1, 3): "runtime"}
    assert found.matches().count() == 4 * 8


@pytest.mark.parametrize("one, other, same", [
    ("SELECT a FROM t WHERE b = 1", "select  A from T -- 7\n where B=23", True),
    ("SELECT a FROM t WHERE b = 1", "SELECT a FROM t WHERE b = '1'", False),
    ("SELECT a FROM t GROUP BY 1", "SELECT a FROM t GROUP BY 2", False),
    ("SELECT a FROM `t1`", "SELECT a FROM `t2`", False),
    ("SELECT a FROM t WHERE b IN (1, 2)", "SELECT a FROM t WHERE b IN (1, 2, 3)", False),
])
def test_which_filters_share_a_template(one, other, same):
    assert (templates.split(one)[0] == templates.split(other)[0]) == same


@pytest.mark.parametrize("end", ["WHERE rand() < 0.5", "ORDER BY created_at LIMIT 10"])
def test_filters_that_choose_among_rows_run_alone(end):
    assert templates.split(f"SELECT supporter_id FROM supporters {end}") is None
