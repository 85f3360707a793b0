"""How many units of each product the next weeks will sell, and which customers will buy again."""

from __future__ import annotations

import datetime as dt
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Periods over which past sales are averaged; a forecast weighs the three means.
SPANS = (1, 4, 13)
#: Earlier periods that are forecast to choose the weights.
TRIALS = 6
_WEIGHTS = tuple(w for w in product((0, 0.25, 0.5, 0.75, 1), repeat=len(SPANS)) if 0.7 <= sum(w) <= 1.05)


def _total(parts: list[Column]) -> Column:
    return reduce(lambda a, b: a + b, parts)


def _means(first: int) -> list[Column]:
    """Mean units per period over each span that ends before period ``first - 1``; a product counts from its first sale on."""
    means = []
    for span in SPANS:
        age = F.greatest(F.least(F.col("age") - first, F.lit(span)), F.lit(1))
        means.append(_total([F.col(f"u{i}") for i in range(first, first + span)]) / age)
    return means


def _weighed(weights: tuple[float, ...]) -> Column:
    return _total([F.lit(float(w)) * F.col("means")[i] for i, w in enumerate(weights)])


def product_demand_forecast(fct_vendas: DataFrame, start: dt.date = dt.date(2025, 12, 4), days: int = 28) -> DataFrame:
    """Forecast of the units that each product sells in ``days`` from ``start``, beside the units before and those really sold.

    Only sales before ``start`` are used. They are summed by product and period of ``days``, counted back from ``start``. A
    forecast is a weighted sum of the product's mean over the last period, the last quarter and the last year. The weights are
    those that would have forecast the last six periods best, by the sum of absolute errors over all products. A single bulk
    order tells little about the next weeks, so a sale counts for at most ten times the mean quantity of all sales.

    One aggregation sums the sales, a second the errors of all weights; the driver gets one number for each."""
    begin = F.lit(start)
    past = fct_vendas.where(F.col("data_venda") < begin)
    usual = past.agg(10 * F.avg("quantidade")).scalar()
    back = F.floor((F.datediff(begin, "data_venda") - 1) / days)
    periods = max(SPANS) + TRIALS
    counted = F.least(F.col("quantidade").cast("double"), usual)
    units = fct_vendas.groupBy("id_produto").agg(
        *(F.coalesce(F.sum(F.when(back == i, counted)), F.lit(0.0)).alias(f"u{i}") for i in range(periods)),
        (F.max(F.when(F.col("data_venda") < begin, back)) + 1).alias("age"),
        F.coalesce(F.sum(F.when(back == 0, F.col("quantidade"))), F.lit(0)).cast("bigint").alias("quantidade_anterior"),
        F.coalesce(F.sum(F.when(back.between(-1, -1), F.col("quantidade"))), F.lit(0)).cast("bigint").alias("quantidade_real"),
    ).where("age is not null")

    # Period i - 1 was to be forecast when period i had just ended; products not sold until then had no forecast.
    trials = F.array(*(F.struct((F.col("age") > i).alias("known"), F.array(*_means(i)).alias("means"), F.col(f"u{i - 1}").alias("sold")) for i in range(1, TRIALS + 1)))
    tried = units.select(F.explode(trials).alias("t")).where("t.known").select("t.means", "t.sold")
    errors = tried.agg(*(F.sum(F.abs(_weighed(w) - F.col("sold"))).alias(f"e{i}") for i, w in enumerate(_WEIGHTS))).first()
    best = min(range(len(_WEIGHTS)), key=lambda i: (errors[i] or 0.0, i))
    final = units.withColumn("means", F.array(*_means(0)))
    return final.select("id_produto", _weighed(_WEIGHTS[best]).alias("previsao"), "quantidade_anterior", "quantidade_real")


#: Purchases of a year from which on customers are alike, and sales that the overall share counts for in a group's share.
MOST_PURCHASES = 20
PRIOR_SALES = 20


def customer_return_forecast(fct_vendas: DataFrame, start: dt.date = dt.date(2025, 10, 3), days: int = 90) -> DataFrame:
    """Chance that each customer buys again in the ``days`` from ``start``, beside what happened.

    Only sales before ``start`` are used. Customers are grouped by their purchases in the year before and by whether they bought
    in the last ``days``. The chance is the share of such customers, grouped in the same way ``days`` earlier, who then
    bought again; small groups lean on the share of all customers. Without earlier customers it is one half.

    Sales are summed once per customer; the table of shares has a row for each group, at most twice ``MOST_PURCHASES`` + 1."""
    ago = F.datediff(F.lit(start), "data_venda")

    def count(low: int, high: int) -> Column:
        return F.count_if(ago.between(low, high))

    customers = fct_vendas.where(F.col("id_cliente").isNotNull()).groupBy("id_cliente").agg(
        F.count_if(ago > 0).alias("compras_anteriores"),
        F.max(F.when(ago > 0, F.col("data_venda"))).alias("ultima_compra"),
        (count(1 - days, 0) > 0).alias("voltou"),
        count(1, 365).alias("year"),
        count(1, days).alias("recent"),
        F.count_if(ago > days).alias("trial_before"),
        count(days + 1, days + 365).alias("trial_year"),
        count(days + 1, 2 * days).alias("trial_recent"),
    ).where("compras_anteriores > 0")

    def group(year: str, recent: str) -> list[Column]:
        return [F.least(F.col(year), F.lit(MOST_PURCHASES)).alias("purchases"), (F.col(recent) > 0).alias("lately")]

    trial = customers.where("trial_before > 0").select(*group("trial_year", "trial_recent"), (F.col("recent") > 0).cast("int").alias("back"))
    overall = trial.agg(F.avg("back")).first()[0]
    usual = F.lit(0.5 if overall is None else overall)
    shares = trial.groupBy("purchases", "lately").agg(((F.sum("back") + PRIOR_SALES * usual) / (F.count(F.lit(1)) + PRIOR_SALES)).alias("share"))
    return customers.select("*", *group("year", "recent")).join(F.broadcast(shares), ["purchases", "lately"], "left").select(
        "id_cliente", F.coalesce("share", usual).alias("probabilidade"), "compras_anteriores", "ultima_compra", "voltou"
    )
