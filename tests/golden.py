"""Hand-written trip rows for two load months, with the values they must give.

All rows are made up for the tests; spaces around fields are intentional.
"""

import csv
import io

from tripmart.schemas import TEXT_ROW_SCHEMA

HEADER = (
    "ride_id,rideable_type,started_at,ended_at,start_station_name,start_station_id,end_station_name,"
    "end_station_id,start_lat,start_lng,end_lat,end_lng,member_casual"
)

APRIL = HEADER + """
R000000000000001,classic_bike,2025-04-01 10:00:50.120,2025-04-01 10:11:10.120,Alder St,STN00001,Birch Ave,STN00002,41.88,-87.63,41.89,-87.63,member
R000000000000001,classic_bike,2025-04-01 10:00:50.120,2025-04-01 10:15:00.000,Alder St,STN00001,Birch Ave,STN00002,41.88,-87.63,41.89,-87.63,member
R000000000000002,electric_bike,2025-04-02 08:00:00.000,2025-04-02 08:00:59.999,,,,,41.91,-87.64,41.91,-87.64,casual
R000000000000002,electric_bike,2025-04-02 08:00:00.000,2025-04-02 08:00:59.999,,,,,41.91,-87.64,41.91,-87.64,casual
R000000000000003,classic_bike,2025-04-03 09:00:00.000,2025-04-04 10:00:00.000,Alder St,STN00001,,,41.88,-87.63,,,casual
R000000000000004,electric_bike,2025-04-05 12:01:30.000,2025-04-05 12:00:00.000, Birch Ave (temp) , STN00002 ,,STN00003,41.89,-87.63,41.9,-87.65,member
R000000000000005,classic_bike,2025-04-06 07:00:00.000,2025-04-06 07:20:00.000,Cedar Rd,STN00003,Alder St,STN00001,41.9,-87.65,41.88,-87.63,member
R000000000000005,classic_bike,2025-04-06 07:00:00.000,2025-04-06 07:25:00.000,Cedar Rd,STN00003,Birch Ave,STN00002,41.9,-87.65,41.89,-87.63,member
R000000000000006,docked_bike,2025-04-07 15:00:00.000,2025-04-07 15:05:00.000,,,Alder St,STN00001,bad,-87.6,41.88,-87.63,casual
R000000000000007,electric_bike,2025-04-30 23:50:00.000,2025-04-30 23:58:00.000,Alder St,STN00001,,,41.88,-87.63,42.0,-87.7,member
"""

MAY = HEADER + """
R000000000000008,classic_bike,2025-04-30 23:40:00.000,2025-05-01 00:10:00.000,Alder St,STN00001,Birch Ave,STN00002,41.88,-87.63,41.89,-87.63,casual
R000000000000009,electric_bike,2025-04-30 23:50:00.000,2025-05-01 00:05:00.000,Birch Ave,STN00002,Alder St,STN00001,41.89,-87.63,41.88,-87.63,member
R000000000000010,classic_bike,2025-05-02 09:00:00.000,2025-05-02 09:30:00.000,Alder Plaza,STN00001,Dogwood Ln,STN00004,41.88,-87.63,41.87,-87.62,member
"""

# Expected facts by ride number: start id, end id, minutes, metres, pickup, drop-off.
EXPECTED_FACTS = {
    ("01", "STN00001", "STN00002"): (10, 1111.95, "station_pickup", "station_dropoff"),
    ("02", None, None): (0, 0.00, "dockless_pickup", "dockless_dropoff"),
    ("03", "STN00001", None): (1500, None, "station_pickup", "missing_station_unknown"),
    ("04", "STN00002", "STN00003"): (-1, 1994.19, "station_pickup", "station_dropoff"),
    ("05", "STN00003", "STN00001"): (20, 2772.46, "station_pickup", "station_dropoff"),
    ("05", "STN00003", "STN00002"): (25, 1994.19, "station_pickup", "station_dropoff"),
    ("06", None, "STN00001"): (5, None, "missing_station_unknown", "station_dropoff"),
    ("07", "STN00001", None): (8, 14545.40, "station_pickup", "dockless_dropoff"),
    ("08", "STN00001", "STN00002"): (30, 1111.95, "station_pickup", "station_dropoff"),
    ("09", "STN00002", "STN00001"): (15, 1111.95, "station_pickup", "station_dropoff"),
    ("10", "STN00001", "STN00004"): (30, 1386.35, "station_pickup", "station_dropoff"),
}


def text_rows(spark, text: str, month: int):
    rows = list(csv.reader(io.StringIO(text.strip("\n"))))[1:]
    path = f"landing/{month}/{month}-trips-0000.zip"
    return spark.createDataFrame([(path, *r) for r in rows], TEXT_ROW_SCHEMA)
