"""Build a copy of the test tables with synthetic skew, nulls and edge-case rows."""

import math
import random

import pyarrow as pa
import pyarrow.parquet as pq

# Non-nullable columns of each table.
NON_NULL_COLUMNS = {
    "songs": ["row_id"],
    "song_lines": ["line_id", "file_name"],
    "song_feed": ["event_id", "row_id"],
    "points": ["id"],
    "point_labels": ["id"],
    "point_feed": ["event_id", "id"],
    "plane_points": ["id"],
    "label_vertices": ["id"],
    "label_edges": [],
    "run_log_lines": ["line_id", "log_name"],
    "embeddings": ["vec_id"],
    "part": ["p_partkey"],
}
# Per table: the columns to skew and the fraction of rows that get the same hot value.
SKEW_SPECS = {
    "songs": (["track_id", "track_artist", "tempo"], 1 / 3),
    "song_feed": (["row_id"], 1 / 3),
    "points": (["features"], 1 / 20),
    "point_feed": (["id"], 1 / 3),
    "plane_points": (["features"], 1 / 3),
    "label_edges": (["src"], 1 / 10),
    "embeddings": (["embedding"], 1 / 20),
    "part": (["p_size", "p_retailprice", "p_type"], 1 / 3),
}

SONG_LINE_SUFFIX = "2001,list,l1,pop,sub,0.5,0.5,1,-5,1,0.1,0.1,0,0.1,0.5,120"
EDGE_CASE_SONG_LINES = [
    '"',
    " ",
    ",",
    'cut,"',
    'cut,"a,"',
    'cut,"a ""b',
    'cut,"a\rb",c\r',
    "," * 22,
    f'#t,"say ""hi"", now",back\\slash\\,+5.,a,"",{SONG_LINE_SUFFIX},2e5',
    f't, padded ,NA, .5E+1 ,a,"""",{SONG_LINE_SUFFIX},200000,surplus',
    f"t,n,a,1e999,a,n,{SONG_LINE_SUFFIX},0x10",
    f"t,n,a,5d,a,n,{SONG_LINE_SUFFIX},\t7",
    f"t,n,a,٥,a,n,{SONG_LINE_SUFFIX},99999999999999999999",
]
EDGE_CASE_RUN_LINES = [
    "2147483647,1e-1,5.",
    "2147483648,0.1,5",
    "+2,0.1,5",
    "2.0,0.1,5",
    '"2",0.1,5',
    "2,0.1,5,",
    " 007 , .10 , 0 ",
    "3,-0.0,1",
    "3,0,2",
    "3,0.5,1e999",
]


def _corrupt_rows(table_name, rows):
    skew_columns, skew_fraction = SKEW_SPECS.get(table_name, ([], 0))
    hot_values = dict(rows[len(rows) // 2])
    for index, row in enumerate(rows):
        # Seed by event_id so that duplicate deliveries of an event stay identical.
        rng = random.Random(f"{table_name}{row.get('event_id', index)}")
        if rng.random() < skew_fraction:
            row.update({column: hot_values[column] for column in skew_columns})
        for column in row:
            if column not in NON_NULL_COLUMNS[table_name] and rng.random() < 0.01:
                row[column] = None


def _make_edge_case_rows(table_name, base_row):
    if table_name == "song_lines":
        overrides = [
            {"raw_line": line, "file_name": "odd name=1/%.csv"}
            for line in EDGE_CASE_SONG_LINES
        ]
    elif table_name == "run_log_lines":
        overrides = [
            {"raw_line": line, "log_name": "scaleup"} for line in EDGE_CASE_RUN_LINES
        ]
    elif table_name == "songs":
        overrides = [
            {"loudness": -0.0, "playlist_subgenre": "\U0001f3b5"},
            {"loudness": 0.0, "playlist_subgenre": "￮"},
            {
                "loudness": math.nan,
                "track_album_release_date": "٢٠٠١",
                "playlist_genre": "null",
            },
        ]
    elif table_name == "points":
        overrides = [{"features": [x] * 14} for x in (0.0, -0.0, 1e6, 1e-300)]
    else:
        overrides = []
    return [
        base_row | override | {NON_NULL_COLUMNS[table_name][0]: 2**62 + i}
        for i, override in enumerate(overrides)
    ]


def write_corrupted_copy(source, target):
    """Write a corrupted copy of the tables in ``source`` to ``target`` and return that path."""
    for table_name in NON_NULL_COLUMNS:
        table = pq.read_table(source / f"{table_name}.parquet")
        rows = table.to_pylist()
        edge_case_rows = _make_edge_case_rows(table_name, rows[0])
        _corrupt_rows(table_name, rows)
        pq.write_table(
            pa.Table.from_pylist(rows + edge_case_rows, table.schema),
            target / f"{table_name}.parquet",
        )
    return str(target)
