"""Column expressions comparing a feed event's event time (``ts``) with its arrival time (``arrived_at``)."""

from pyspark.sql import Column
from pyspark.sql.functions import col, unix_seconds, when

from fairstars.functions.calendar import DAY, utc_date
from fairstars.functions.validity import is_finite

MAX_DELAY = DAY


def arrival_day() -> Column:
    return utc_date(unix_seconds("arrived_at"))


def is_late() -> Column:
    """Check whether an event arrived over a day after its event time, in whole seconds. Null if ``ts`` is null."""
    return col("ts") < unix_seconds("arrived_at") - MAX_DELAY


def objection() -> Column:
    """Return the event-time rejection reason (``invalid``, ``future_dated`` or ``late``), or null if accepted."""
    return (
        when(~is_finite() | col("ts").isNull(), "invalid")
        .when(col("ts") > unix_seconds("arrived_at"), "future_dated")
        .when(is_late(), "late")
    )
