"""Default editorial and modelling settings shared by all jobs."""

# An article is on topic if its text contains any of these terms.
TOPICS = (
    "barcelona",
    "real madrid",
    "atletico",
    "sevilla",
    "valencia",
    "laliga",
    "la liga",
    "espanyol",
)

# Players to search for in press articles when no watch list is given.
WATCHED_NAMES = (
    "Alba",
    "Busquets",
    "De Jong",
    "Dembele",
    "Griezmann",
    "Lenglet",
    "Messi",
    "Pedri",
    "Pique",
    "Ter Stegen",
)

# Common English words excluded from keyword extraction.
STOP_WORDS = (
    "a",
    "also",
    "an",
    "and",
    "are",
    "as",
    "at",
    "be",
    "been",
    "but",
    "by",
    "could",
    "for",
    "from",
    "had",
    "has",
    "have",
    "he",
    "her",
    "his",
    "in",
    "is",
    "it",
    "more",
    "not",
    "of",
    "on",
    "or",
    "said",
    "she",
    "that",
    "the",
    "their",
    "they",
    "this",
    "to",
    "was",
    "we",
    "were",
    "which",
    "who",
    "will",
    "with",
    "would",
)
MIN_KEYWORD_LENGTH = 4

# Stored labels for a home win, a draw and an away win.
HOME_WIN = "local"
DRAW = "empate"
AWAY_WIN = "visitante"

# Segmentation settings: the number of clusters, the k-means seed, and the tier labels from lowest to highest.
CLUSTER_COUNT = 3
SEED = 42
TIERS = ("weak", "middle", "top")

# Approximate distinct counts use 2**14 HyperLogLog registers, for a standard error of 0.8%.
SKETCH_BITS = 14
