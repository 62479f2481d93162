"""Column builders shared by the operators: text rules, ids, carriers, geohash."""

from adlens.functions.text import (
    is_not_blank,
    parse_double,
    parse_int,
    java_trim,
    valid_request_time,
)
from adlens.functions.ids import all_user_ids, primary_user_id
from adlens.functions.carrier import normalize_carrier, device_os
from adlens.functions.geo import with_geohash, coordinates, in_mainland

__all__ = [
    "is_not_blank", "parse_double", "parse_int", "java_trim", "valid_request_time",
    "all_user_ids", "primary_user_id", "normalize_carrier", "device_os",
    "with_geohash", "coordinates", "in_mainland",
]
