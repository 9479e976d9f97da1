"""What the operators of a finished plan counted."""


def _operators(plan):
    name = plan.nodeName()
    if name == "AdaptiveSparkPlan":
        yield from _operators(plan.executedPlan())
    elif name.endswith("QueryStage"):
        yield from _operators(plan.plan())
    elif name != "ReusedExchange":
        yield plan
        children = plan.children()
        for i in range(children.size()):
            yield from _operators(children.apply(i))


def operator_metrics(df, metric: str) -> list[int]:
    """Run ``df`` and return ``metric`` of every operator that has it."""
    execution = df._jdf.queryExecution()
    df._jdf.collectToPython()
    found = [op.metrics().get(metric) for op in _operators(execution.executedPlan())]
    return [m.get().value() for m in found if m.isDefined()]
