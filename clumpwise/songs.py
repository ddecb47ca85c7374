"""Song schema and default clustering parameters."""

GENRE = "playlist_genre"
SUBGENRE = "playlist_subgenre"
RELEASE_DATE = "track_album_release_date"
POPULARITY = "track_popularity"
YEAR = "release_year"

# The columns of a song record, in file order.
COLUMNS = (
    "track_id",
    "track_name",
    "track_artist",
    "track_popularity",
    "track_album_id",
    "track_album_name",
    "track_album_release_date",
    "playlist_name",
    "playlist_id",
    "playlist_genre",
    "playlist_subgenre",
    "danceability",
    "energy",
    "music_key",
    "loudness",
    "music_mode",
    "speechiness",
    "acousticness",
    "instrumentalness",
    "liveness",
    "valence",
    "tempo",
    "duration_ms",
)
# Alternative column names used in exports, mapped to their canonical names.
ALIASES = {"key": "music_key", "mode": "music_mode"}
MEASURES = (POPULARITY, *COLUMNS[COLUMNS.index("danceability") :])
TEXT_COLUMNS = tuple(name for name in COLUMNS if name not in MEASURES)
CATEGORIES = (GENRE, SUBGENRE)
TYPED_SCHEMA = ", ".join(
    f"{name} {'double' if name in MEASURES else 'string'}" for name in COLUMNS
)

# Valid genres. Any other value indicates a malformed record.
GENRES = ("pop", "rock", "rap", "edm", "r&b", "latin")

# Analysis defaults: PCA components, sample fraction, random seed, and DBSCAN epsilon and min_pts.
N_COMPONENTS = 14
SAMPLE_FRACTION = 0.5
SEED = 123456
EPSILON = 2.0
MIN_PTS = 20

# Experiments: (epsilon, min_pts) pairs to compare, sample sizes, and explained variance target.
DENSITY_SETTINGS = ((2.0, 20), (1.7, 10), (1.6, 10), (1.2, 5))
SAMPLE_PERCENTS = (10, 20, 40, 80, 100)
VARIANCE_TARGET = 0.8

# Reports: bins per histogram and entries per ranking.
HISTOGRAM_BINS = 50
TOP_N = 10
