"""DuckDB SQL equivalents of the resampling queries."""

from gridseries.metrics import FUELS
from gridseries.queries.common_sql import FINITE, key_field_sql

ROLLUPS_SQL = f"""
    WITH {FINITE}
    SELECT source, metric, grain, date_trunc(grain, ts) AS period_start, count(*) AS value_count,
           avg(value) AS mean_value, min(value) AS min_value, max(value) AS max_value,
           first(ts ORDER BY value DESC, ts) AS peak_ts
    FROM (SELECT *, unnest(['hour', 'day', 'month']) AS grain FROM finite) GROUP BY ALL"""

LOAD_GRID_SQL = f"""
    WITH {FINITE},
    observed AS (
        SELECT source, time_bucket(INTERVAL 15 MINUTE, ts) AS tick, avg(value) AS mw
        FROM finite WHERE metric = 'consommation' GROUP BY ALL),
    ticks AS (
        SELECT source, unnest(generate_series(min(tick), max(tick), INTERVAL 15 MINUTE)) AS ts
        FROM observed GROUP BY source),
    framed AS (
        SELECT t.source, ts, b.mw AS mw_before, a.mw AS mw_after,
               epoch(ts) - epoch(b.tick) AS elapsed, epoch(a.tick) - epoch(b.tick) AS span
        FROM ticks t
        ASOF JOIN observed b ON b.source = t.source AND ts >= b.tick
        ASOF JOIN observed a ON a.source = t.source AND ts <= a.tick)
    SELECT source, ts,
           CASE WHEN span = 0 THEN mw_before
                WHEN span <= 7200 THEN mw_before + (mw_after - mw_before) * elapsed / span
           END AS value,
           CASE WHEN span = 0 THEN 'observed' WHEN span <= 7200 THEN 'interpolated'
                ELSE 'missing' END AS kind
    FROM framed"""

GENERATION_MIX_SQL = f"""
    WITH {FINITE},
    means AS (
        SELECT source, ts::DATE AS data_day, metric AS fuel,
               count(*) AS value_count, avg(value) AS mean_mw
        FROM finite
        WHERE metric IN ('fioul', 'charbon', 'gaz', 'nucleaire', 'eolien', 'solaire',
                         'hydraulique', 'bioenergies')
        GROUP BY ALL)
    SELECT *, mean_mw / nullif(sum(mean_mw) OVER (PARTITION BY source, data_day), 0) AS "share"
    FROM means"""

DAILY_ENERGY_SQL = f"""
    WITH {FINITE},
    points AS (
        SELECT {key_field_sql("perimetre")} AS perimetre, {key_field_sql("nature")} AS nature,
               metric, ts, max(value) AS value
        FROM finite GROUP BY ALL),
    spans AS (
        SELECT *, least(ts + INTERVAL 60 MINUTE,
                        lead(ts) OVER (PARTITION BY perimetre, nature, metric ORDER BY ts)) AS until
        FROM points WHERE perimetre IS NOT NULL AND nature IS NOT NULL),
    pieces AS (
        SELECT perimetre, nature, data_day, metric, value,
               epoch_us(greatest(ts, data_day::TIMESTAMPTZ)) AS begins,
               epoch_us(least(until, (data_day + 1)::TIMESTAMPTZ)) AS ends,
               (ends - begins) / 3600e6 AS hours
        FROM (SELECT *, unnest([ts::DATE, ts::DATE + 1]) AS data_day FROM spans) WHERE hours > 0),
    energy AS (
        SELECT perimetre, nature, data_day,
               coalesce(sum(hours) FILTER (metric = 'consommation'), 0) AS load_hours,
               sum(hours * value) FILTER (metric = 'consommation') AS load_mwh,
               sum(hours * value) FILTER (metric IN {FUELS}) AS generation_mwh
        FROM pieces WHERE metric = 'consommation' OR metric IN {FUELS} GROUP BY ALL),
    emissions AS (
        SELECT perimetre, nature, data_day,
               sum((least(f.ends, r.ends) - greatest(f.begins, r.begins)) / 3600e6
                   * f.value * r.value / 1000) AS co2_tonnes
        FROM pieces f JOIN pieces r USING (perimetre, nature, data_day)
        WHERE f.metric IN {FUELS} AND r.metric = 'taux_co2'
          AND f.begins < r.ends AND r.begins < f.ends
        GROUP BY ALL)
    FROM energy LEFT JOIN emissions USING (perimetre, nature, data_day)"""
