"""Maintenance planning, late tracking changes and part matching on small fixed rows."""

import datetime as dt
from fleetlog.operators.tracking import fold_changes, update_state
from fleetlog.plans.maintenance import gaps_by_model, returning_issues
from fleetlog.sources.tables import SCHEMAS


def day(n: int) -> dt.date:
    return dt.date(2024, 1, n)


def test_gaps_between_visit_days(spark):
    visits = [(1, "a", "H1", day(1)), (2, "a", "H1", day(1)), (3, "a", "H2", day(5)), (4, "a", "H1", day(5)), (5, "a", "H1", day(11)),
              (6, "b", None, day(2)), (7, "c", "H1", day(3)), (8, "c", "H1", day(5))]
    found = gaps_by_model(spark.createDataFrame(visits, "source_row long, vin string, model string, day date")).collect()
    assert {tuple(r) for r in found} == {("H1", 2, 5, 4.0), ("UNKNOWN", 1, 1, None), ("ALL", 3, 6, 4.0)}


def test_issues_that_return(spark):
    reports = [("a", day(1), "Rem  bunyi"), ("a", day(1), "rem bunyi"), ("a", day(9), "rem berisik"), ("a", day(4), "rem berisik"),
               ("a", day(4), "lampu mati"), ("b", day(2), "lampu mati"), ("b", day(3), "Lampu mati ")]
    terms = [("REM bunyi", None, None, "brake_noise", None), ("rem berisik", None, None, "brake_noise", None)]
    found = returning_issues(spark.createDataFrame(reports, "vin string, day date, phrase string"),
                             spark.createDataFrame(terms, SCHEMAS["complaint_terms"])).collect()
    assert {tuple(r) for r in found} == {("a", "brake_noise", 3, day(1), day(9), 3), ("b", "lampu mati", 2, day(2), day(3), 1)}


def test_late_tracking_changes(spark):
    def at(n):
        return dt.datetime(2024, 1, 1, 0, n)

    def changes(*rows):
        return spark.createDataFrame([("o", "s", key, *rest) for key, *rest in rows], SCHEMAS["tracking_updates"])

    state = fold_changes(changes(("p", True, at(5), "ann", "first"), ("p", None, at(7), "ann", None), ("q", False, at(5), "ann", None)))
    late = changes(("p", False, at(4), "bob", "old"), ("q", True, at(3), "bob", "kept"), ("q", True, at(5), "bob", None),
                   ("r", True, at(1), "bob", None))
    once = update_state(state, late)
    expected = {("o", "s", "p", True, at(5), "ann", "first", at(4), at(7)), ("o", "s", "q", False, None, None, "kept", at(3), at(5)),
                ("o", "s", "r", True, at(1), "bob", None, at(1), at(1))}
    assert {tuple(r) for r in once.collect()} == expected == {tuple(r) for r in update_state(once, late).collect()}
    newer = changes(("p", False, at(8), "bob", "new"), ("q", True, at(9), "bob", None))
    before = changes(("p", True, at(5), "ann", "first"), ("q", False, at(5), "ann", None))
    assert {tuple(r) for r in update_state(fold_changes(before), newer).collect()} == {
        tuple(r) for r in fold_changes(before.unionByName(newer)).collect()}
