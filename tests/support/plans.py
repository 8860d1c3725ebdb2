"""Helpers to capture and inspect the physical plans Spark executes, including write plans."""

import re
from contextlib import contextmanager


@contextmanager
def executed_plans(spark):
    """Yield a list that is populated on exit with the text of every physical plan executed in the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    plans = []

    def iter_executions_newest_first():
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList().toIndexedSeq()
        return (executions.apply(index) for index in reversed(range(executions.size())))

    baseline_id = next(
        (execution.executionId() for execution in iter_executions_newest_first()), -1
    )
    yield plans
    for execution in iter_executions_newest_first():
        if execution.executionId() <= baseline_id:
            break
        plans.append(execution.physicalPlanDescription())


def get_exchange_columns(plans):
    """Return the names of the columns that are shuffled or broadcast."""
    exchanges = (
        exchange
        for plan in plans
        for exchange in re.findall(r"^\(\d+\) \w*Exchange\nInput.*", plan, re.MULTILINE)
    )
    return {
        name for exchange in exchanges for name in re.findall(r"(\w+)#\d+", exchange)
    }
