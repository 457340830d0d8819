"""Control where expensive expressions are evaluated in the query plan."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def evaluate_once(expression: Column) -> Column:
    """Wrap an expression in a generator so it is evaluated only at this point in the plan.

    Predicate pushdown inlines a column's expression into the filter, even below an aggregation
    meant to reduce its input. Filters on a generator's output are not pushed down.
    """
    return explode(array(expression))
