"""Geographic distance functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, cos, radians, sin, sqrt, when

EARTH_RADIUS_KM = 6371.0


def haversine_km(start: Column, end: Column) -> Column:
    """Return the haversine distance between two ``latitude``/``longitude`` structs in degrees."""

    def haversine(field: str) -> Column:
        return F.pow(sin(radians(end[field] - start[field]) / 2), 2)

    cos_lat_product = cos(radians(start["latitude"])) * cos(radians(end["latitude"]))
    half_chord = sqrt(haversine("latitude") + cos_lat_product * haversine("longitude"))
    # Clamp to 1: for antipodal points, rounding error can push the value outside asin's domain.
    return 2 * EARTH_RADIUS_KM * asin(when(half_chord > 1, 1.0).otherwise(half_chord))
