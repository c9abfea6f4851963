"""Evaluation jobs: the scouting grade as a success probability and a value prediction.

The stand-in scores are the pre-draft grade (p = grade / 100, pred = grade /
10) against realised outcomes from the feature store.  The same operators
evaluate model output: pass any frame with y/p or truth/pred columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.operators import metrics
from cohortlab.plans.datasets import TARGETS_SQL, scored_entrants


def classification_metrics(spark: SparkSession, base_dir: str, t: float = 0.5) -> DataFrame:
    """Threshold metrics, log loss and Brier score of grade-based success probabilities."""
    return metrics.classification_metrics(scored_entrants(spark, base_dir), t)


def curve_areas(spark: SparkSession, base_dir: str) -> DataFrame:
    """ROC-AUC and PR-AUC of grade-based success probabilities."""
    return metrics.curve_areas(scored_entrants(spark, base_dir))


def optimize_threshold(spark: SparkSession, base_dir: str, floor: float = 0.95) -> DataFrame:
    """Threshold that best finds failures while keeping success recall above ``floor``."""
    return metrics.optimize_threshold(scored_entrants(spark, base_dir), floor)


def confusion_report(spark: SparkSession, base_dir: str, floor: float = 0.95) -> DataFrame:
    """Confusion matrix and class rates at the optimised threshold, with curve areas."""
    rows = scored_entrants(spark, base_dir)
    return metrics.confusion_report(rows, metrics.optimize_threshold(rows, floor))


def value_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return scored_entrants(spark, base_dir).where(F.col("cleared_sieve") == 1)


def regression_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """RMSE and MAE of grade-based value predictions, from raw and from log1p space."""
    rows = value_rows(spark, base_dir)
    logged = rows.select(F.log1p("truth").alias("truth"), F.log1p("pred").alias("pred"))
    return metrics.regression_metrics(rows, "raw").unionByName(
        metrics.regression_metrics(logged, "log"))


def tail_error(spark: SparkSession, base_dir: str, top_pct: float = 0.1) -> DataFrame:
    """MAE of value predictions over the top tenth of true values."""
    return metrics.tail_error(value_rows(spark, base_dir), top_pct).select("cut", "tail_rows",
                                                                          "tail_mae")


def reliability_table(spark: SparkSession, base_dir: str, n_bins: int = 10) -> DataFrame:
    """Mean predicted probability and observed success rate per probability bin."""
    return metrics.reliability_table(scored_entrants(spark, base_dir), n_bins)


def quadrant_impact(spark: SparkSession, base_dir: str, t: float = 0.5) -> DataFrame:
    """Counts, mean outcomes and total value per confusion quadrant, per group and overall."""
    return metrics.quadrant_impact(scored_entrants(spark, base_dir), t)


def value_retention(spark: SparkSession, base_dir: str, t: float = 0.5) -> DataFrame:
    """Share of true successes' value the grade-based classifier keeps, per group."""
    return metrics.value_retention(scored_entrants(spark, base_dir), t)


def grouped_ndcg(spark: SparkSession, base_dir: str, k: int = 64) -> DataFrame:
    """NDCG@k of grade-based value ranking within each cohort and its mean."""
    return metrics.grouped_ndcg(scored_entrants(spark, base_dir), k)


def top_k_quality(spark: SparkSession, base_dir: str, k: int = 64) -> DataFrame:
    """Weighted error and bias on each cohort's predicted top k, and the composite score."""
    return metrics.top_k_quality(scored_entrants(spark, base_dir), k)


def top_k_capture(spark: SparkSession, base_dir: str, k: int = 50) -> DataFrame:
    """Share of the truly best entrants also ranked among the predicted best."""
    return metrics.top_k_capture(scored_entrants(spark, base_dir), k)


SCORED_SQL = TARGETS_SQL + """,
sc as (select player_id, year, position_group, cleared_sieve as y, grade::double / 100 as p,
              composite_value as truth, grade::double / 10 as pred, peak_overall, surplus,
              composite_value, cleared_sieve
       from fs where grade is not null)
"""

CLASSIFICATION_METRICS_SQL = SCORED_SQL + """,
m as (select count(*) n, count(*) filter (where p >= 0.5 and y = 1) tp,
             count(*) filter (where p >= 0.5 and y = 0) fp, count(*) filter (where p < 0.5 and y = 1) fn,
             -avg(y * ln(greatest(least(p, 1 - 1e-15), 1e-15))
                  + (1 - y) * ln(1 - greatest(least(p, 1 - 1e-15), 1e-15))) as log_loss,
             avg((p - y) * (p - y)) as brier from sc),
pr as (select *, case when tp + fp = 0 then 0 else tp / (tp + fp) end as precision,
             case when tp + fn = 0 then 0 else tp / (tp + fn) end as recall from m)
select n::bigint as n, precision::double as precision, recall::double as recall,
       case when 0.25 * precision + recall = 0 then 0
            else 1.25 * precision * recall / (0.25 * precision + recall) end::double as f05,
       case when n = 0 then 0 else (tp + fp) / n end::double as positive_rate,
       log_loss::double as log_loss, brier::double as brier
from pr
"""

_CURVES = """,
sc_c as (select p, sum(y) pos, sum(1 - y) neg from sc group by p),
tt as (select sum(pos) pp, sum(neg) nn from sc_c),
rc as (select sc_c.*, sum(pos) over (order by p desc) tp, sum(neg) over (order by p desc) fp from sc_c),
curves as (
  select case when pp > 0 and nn > 0 then sum(pos * (nn - fp + 0.5 * neg)) / (pp * nn) end::double as roc_auc,
         case when pp > 0 and nn > 0 then sum((tp / pp - (tp - pos) / pp) * (tp / (tp + fp)
              + case when tp - pos + fp - neg = 0 then 1 else (tp - pos) / (tp - pos + fp - neg) end) / 2)
         end::double as pr_auc
  from rc, tt group by pp, nn)
"""

CURVE_AREAS_SQL = SCORED_SQL + _CURVES + "select roc_auc, pr_auc from curves"

_SCAN = """,
grid as (select i::double / 100 as t from range(1, 100) g(i)),
cnt as (select t, count(*) filter (where p >= t and y = 1) tp, count(*) filter (where p >= t and y = 0) fp,
               count(*) filter (where p < t and y = 1) fn, count(*) filter (where p < t and y = 0) tn
        from grid, sc group by t),
rates as (select *, case when tp + fn = 0 then 0 else tp / (tp + fn) end as c1r,
                 case when tn + fn = 0 then 0 else tn / (tn + fn) end as c0p,
                 case when tn + fp = 0 then 0 else tn / (tn + fp) end as c0r from cnt),
f as (select *, case when c0p + c0r = 0 then 0 else 2 * c0p * c0r / (c0p + c0r) end as c0f,
             c1r >= 0.95 as feasible from rates),
best as (select * from f order by feasible desc, case when feasible then c0f end desc nulls last,
                 case when not feasible then c1r end desc nulls last, c0f desc, t limit 1)
"""

OPTIMIZE_THRESHOLD_SQL = SCORED_SQL + _SCAN + """
select t::double as threshold, c1r::double as class1_recall, c0f::double as class0_f1, feasible from best
"""

CONFUSION_REPORT_SQL = SCORED_SQL + _SCAN + _CURVES + """
select t::double as threshold, tn::bigint as tn, fp::bigint as fp, fn::bigint as fn, tp::bigint as tp,
       c1r::double as class1_recall, c0p::double as class0_precision, c0r::double as class0_recall,
       c0f::double as class0_f1, roc_auc, pr_auc
from best, curves
"""

REGRESSION_METRICS_SQL = SCORED_SQL + """,
vr as (select * from sc where cleared_sieve = 1)
select 'raw' as space, count(*)::bigint as n, sqrt(avg(power(greatest(pred, 0) - truth, 2)))::double as rmse,
       avg(abs(greatest(pred, 0) - truth))::double as mae from vr
union all
select 'log', count(*)::bigint, sqrt(avg(power((exp(ln(1 + pred)) - 1) - (exp(ln(1 + truth)) - 1), 2)))::double,
       avg(abs((exp(ln(1 + pred)) - 1) - (exp(ln(1 + truth)) - 1)))::double from vr
"""

TAIL_ERROR_SQL = SCORED_SQL + """,
vr as (select * from sc where cleared_sieve = 1),
q as (select quantile_cont(truth, 0.9) as cut from vr)
select q.cut::double as cut, count(*)::bigint as tail_rows, avg(abs(pred - truth))::double as tail_mae
from vr, q where vr.truth >= q.cut group by q.cut
"""

RELIABILITY_TABLE_SQL = SCORED_SQL + """,
bn as (select sc.*, (select min(i) from range(0, 10) g(i) where sc.p <= (i + 1)::double / 10) as bin from sc)
select bin::integer as bin, count(*)::bigint as n, avg(p)::double as mean_prob,
       avg(y)::double as success_rate from bn group by bin
"""

_QUAD = """,
qd as (select coalesce(position_group, 'UNKNOWN') as position_group,
              case when y = 1 and p >= 0.5 then 'TP' when y = 1 then 'FN' when p >= 0.5 then 'FP'
                   else 'TN' end as quadrant, peak_overall, surplus, composite_value from sc)
"""

QUADRANT_IMPACT_SQL = SCORED_SQL + _QUAD + """
select position_group, quadrant, count(*)::bigint as n, round(avg(peak_overall), 2)::double as mean_peak,
       round(avg(surplus), 4)::double as mean_surplus, sum(composite_value)::double as total_value
from qd group by position_group, quadrant
union all
select 'ALL', quadrant, count(*)::bigint, round(avg(peak_overall), 2)::double,
       round(avg(surplus), 4)::double, sum(composite_value)::double
from qd group by quadrant
"""

VALUE_RETENTION_SQL = SCORED_SQL + _QUAD + """,
gq as (select position_group, count(*) filter (where quadrant = 'TP') tp, count(*) filter (where quadrant = 'FN') fn,
             count(*) filter (where quadrant = 'FP') fp, count(*) filter (where quadrant = 'TN') tn,
             coalesce(sum(composite_value) filter (where quadrant = 'TP'), 0) tpv,
             coalesce(sum(composite_value) filter (where quadrant = 'FN'), 0) fnv
      from qd group by position_group)
select position_group, tp::bigint as tp, fn::bigint as fn, fp::bigint as fp, tn::bigint as tn,
       tpv::double as tp_value, fnv::double as fn_value,
       case when tpv + fnv = 0 then null else tpv / (tpv + fnv) end::double as retention
from gq
"""

_NDCG = """,
gn as (select *, greatest(truth, 0) as gain from sc),
rp as (select *, row_number() over (partition by year order by pred desc, player_id) rk from gn),
ri as (select *, row_number() over (partition by year order by gain desc, player_id) rk from gn),
dd as (select year, sum(gain / log2(rk + 1)) dcg from rp where rk <= 64 group by year),
i2 as (select year, sum(gain / log2(rk + 1)) idcg from ri where rk <= 64 group by year),
nsz as (select year, count(*) n from sc group by year),
nd as (select nsz.year, nsz.n, dd.dcg, i2.idcg, case when i2.idcg > 0 then dd.dcg / i2.idcg else 0 end as ndcg
       from nsz join dd on nsz.year = dd.year join i2 on nsz.year = i2.year)
"""

GROUPED_NDCG_SQL = SCORED_SQL + _NDCG + """
select year, n::bigint as n, dcg::double as dcg, idcg::double as idcg, ndcg::double as ndcg,
       (select avg(ndcg) from nd)::double as mean_ndcg from nd
"""

TOP_K_QUALITY_SQL = SCORED_SQL + _NDCG + """,
tk as (select *, 1 / log2(rk + 1) as w from rp where rk <= 64),
qq as (select year, count(*) as rws, sum(w * abs(pred - truth)) / sum(w) as wmae,
              avg(greatest(truth, 0)) as mg, avg(pred - truth) as bias from tk group by year)
select qq.year, rws::bigint as rows, wmae::double as wmae, (wmae / greatest(mg, 1e-9))::double as wmae_norm,
       bias::double as bias, (nd.ndcg - 0.25 * wmae / greatest(mg, 1e-9))::double as composite
from qq join nd on qq.year = nd.year
"""

TOP_K_CAPTURE_SQL = SCORED_SQL + """,
ta as (select player_id, year from sc order by truth desc, player_id, year limit 50),
tb as (select player_id, year from sc order by pred desc, player_id, year limit 50),
o as (select count(*) as overlap from (select * from ta intersect select * from tb))
select 50::integer as k, overlap::bigint as overlap, (overlap / 50.0)::double as capture from o
"""
