"""Exact k-nearest points by great-circle distance, as grid equi-joins.

Points are keyed by a latitude/longitude grid cell. Each site is joined to
the points of the cells within a ring around its own cell, and its k nearest
candidates are kept. A site is settled when its k-th candidate is strictly
closer than any point outside the searched cells could be; unsettled sites
search again with a doubled ring, until the ring covers the globe. No pair
outside the searched rings is ever formed.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.functions.geo import EARTH_RADIUS_KM, haversine_km
from pitchlake.operators.relational import materialize, top_k_per_group


def _outside_bound_km(lat: F.Column, lon: F.Column, cell_deg: float, r: int) -> F.Column:
    """A lower bound on the distance from (lat, lon) to any point outside its search square."""
    cy = F.floor(lat / cell_deg)
    cx = F.floor(lon / cell_deg)
    lo_lat = (cy - r) * cell_deg
    hi_lat = (cy + r + 1) * cell_deg
    inf = F.lit(float("inf"))
    km_per_deg = EARTH_RADIUS_KM * math.pi / 180.0
    below = F.when(lo_lat <= -90.0, inf).otherwise((lat - lo_lat) * km_per_deg)
    above = F.when(hi_lat >= 90.0, inf).otherwise((hi_lat - lat) * km_per_deg)
    lat_bound = F.least(below, above)

    width = (2 * r + 1) * cell_deg
    delta = F.least(lon - (cx - r) * cell_deg, (cx + r + 1) * cell_deg - lon)
    band_lo = F.greatest(lo_lat, F.lit(-90.0))
    band_hi = F.least(hi_lat, F.lit(90.0))
    cos_band = F.least(F.cos(F.radians(band_lo)), F.cos(F.radians(band_hi)))
    hav = F.greatest(F.lit(0.0), F.cos(F.radians(lat))) * F.greatest(F.lit(0.0), cos_band) * F.pow(F.sin(F.radians(delta) / 2), 2)
    lon_bound = F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(F.least(F.lit(1.0), hav)))
    lon_bound = F.when((F.lit(width) >= 360.0) | (delta >= 180.0), inf).otherwise(lon_bound)
    return F.least(lat_bound, lon_bound)


def nearest_k(
    sites: DataFrame,
    site_key: str,
    site_lat: str,
    site_lon: str,
    points: DataFrame,
    point_key: str,
    point_lat: str,
    point_lon: str,
    k: int,
    cell_deg: float = 1.0,
) -> DataFrame:
    """The k nearest points of every site: (site_key, rank, point_key, distance_km).

    Ranks run 1..k by (distance, point key); a site sees fewer than k rows
    only when fewer than k points exist. Sites must have distinct keys.
    """
    cols = int(round(360.0 / cell_deg))
    min_row = math.floor(-90.0 / cell_deg)
    max_row = math.floor(90.0 / cell_deg)

    pts = points.select(
        F.col(point_key).alias("_pk"), F.col(point_lat).alias("_plat"), F.col(point_lon).alias("_plon")
    ).where(F.col("_plat").isNotNull() & F.col("_plon").isNotNull()).select(
        "*",
        F.floor(F.col("_plat") / cell_deg).cast("int").alias("_cy"),
        F.pmod(F.floor(F.col("_plon") / cell_deg), F.lit(cols)).cast("int").alias("_cx"),
    )
    pending = sites.select(
        F.col(site_key).alias("_sk"), F.col(site_lat).alias("_slat"), F.col(site_lon).alias("_slon")
    ).where(F.col("_slat").isNotNull() & F.col("_slon").isNotNull())

    settled: DataFrame | None = None
    r = 1
    while True:
        full = (2 * r + 1) >= cols and (r * cell_deg) >= 180.0
        cy = F.floor(F.col("_slat") / cell_deg).cast("int")
        cx = F.floor(F.col("_slon") / cell_deg).cast("int")
        rows = F.sequence(F.greatest(cy - r, F.lit(min_row)), F.least(cy + r, F.lit(max_row)))
        if 2 * r + 1 >= cols:
            columns = F.sequence(F.lit(0), F.lit(cols - 1))
        else:
            columns = F.transform(F.sequence(cx - r, cx + r), lambda c: F.pmod(c, F.lit(cols)))
        cells = pending.select(
            "_sk", "_slat", "_slon", F.explode(rows).alias("_cy"), columns.alias("_cxs")
        ).select("_sk", "_slat", "_slon", "_cy", F.explode("_cxs").alias("_cx"))
        cand = cells.join(pts, ["_cy", "_cx"]).select(
            "_sk", "_slat", "_slon", "_pk",
            haversine_km(F.col("_slat"), F.col("_slon"), F.col("_plat"), F.col("_plon")).alias("distance_km"),
        )
        top = materialize(top_k_per_group(cand, ["_sk"], [F.col("distance_km"), F.col("_pk")], k))
        stats = top.groupBy("_sk", "_slat", "_slon").agg(
            F.count(F.lit(1)).alias("_n"), F.max("distance_km").alias("_kth")
        )
        bound = _outside_bound_km(F.col("_slat"), F.col("_slon"), cell_deg, r)
        ok = F.lit(True) if full else ((F.col("_n") >= k) & (F.col("_kth") < bound))
        done = stats.where(ok).select("_sk")
        result = top.join(done, "_sk", "left_semi").select("_sk", "rank", "_pk", "distance_km")
        settled = result if settled is None else settled.unionByName(result)
        pending = materialize(pending.join(done, "_sk", "left_anti"))
        if full or pending.isEmpty():
            break
        r = min(r * 2, int(math.ceil(180.0 / cell_deg)))
    return settled.select(
        F.col("_sk").alias(site_key), "rank", F.col("_pk").alias(point_key), "distance_km"
    )
