"""The lake's topic list, shared by all article rebuilds, merges and streams."""

from collections.abc import Sequence

from matchlake.defaults import TOPICS
from matchlake.storage import markers
from matchlake.storage.lake import Lake

_TOPICS_FILE = "_topics.json"


def get_topics(lake: Lake) -> Sequence[str]:
    """Return the lake's saved topic list, or the default list if none has been set."""
    marker = markers.read(lake.spark, f"{lake.root}/{_TOPICS_FILE}")
    return TOPICS if marker is None else marker["topics"]


def set_topics(lake: Lake, topics: Sequence[str]) -> None:
    """Save ``topics`` for all jobs that start after this call. Existing tables are not modified."""
    if not all(topics):
        raise ValueError("a topic must not be empty")
    markers.write(lake.spark, f"{lake.root}/{_TOPICS_FILE}", {"topics": list(topics)})
