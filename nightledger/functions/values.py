"""Helper expressions for warehouse columns."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from nightledger.schemas import DECLINED, MONEY_TOTAL, SUCCESS


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def has_null(col_names: Iterable[str]) -> Column:
    return any_of(F.isnull(name) for name in col_names)


def null_column_names(col_names: Iterable[str]) -> Column:
    """Return the comma-separated names of a row's null columns."""
    return F.concat_ws(",", *(F.when(F.isnull(name), name) for name in col_names))


def matching_condition_names(conditions: dict[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in the given order."""
    return F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in conditions.items()))
    )


def full_name() -> Column:
    """Concatenate a client's last name, first name and patronymic without trimming; null if any part is null."""
    space = F.lit(" ")
    return F.concat("last_name", space, "first_name", space, "patronymic")


def is_declined() -> Column:
    return F.col("oper_result") == DECLINED


def is_success() -> Column:
    return F.col("oper_result") == SUCCESS


def sum_amounts(amount: Column | str) -> Column:
    """Return the exact sum of the amounts, or 0 if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_TOTAL)
