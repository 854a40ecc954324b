"""Scans of the input tables and writes of job output."""
from tablefit.sources.tables import (
    CAR_LISTINGS_SCHEMA,
    DIAGNOSIS_FEATURES,
    HOTEL_OFFERS_SCHEMA,
    read_car_listings,
    read_curve_points,
    read_diagnosis,
    read_embeddings,
    read_hotel_offers,
    read_salary_records,
    read_table,
    read_tracked_runs,
    table_scan,
)

__all__ = [
    "CAR_LISTINGS_SCHEMA",
    "DIAGNOSIS_FEATURES",
    "HOTEL_OFFERS_SCHEMA",
    "read_car_listings",
    "read_curve_points",
    "read_diagnosis",
    "read_embeddings",
    "read_hotel_offers",
    "read_salary_records",
    "read_table",
    "read_tracked_runs",
    "table_scan",
]
