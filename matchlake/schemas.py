"""Schemas for the three data sources. All fields are nullable."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_TEXT = StringType()


def _struct(fields: dict[str, DataType]) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def _concat_schemas(*schemas: StructType) -> StructType:
    return StructType([field for schema in schemas for field in schema.fields])


_ID_NAME_STRUCT = _struct({"id": _LONG, "name": _TEXT})

# Results database.
COUNTRY = _ID_NAME_STRUCT
LEAGUE = _struct({"id": _LONG, "country_id": _LONG, "name": _TEXT})
TEAM = _struct(
    {
        "id": _LONG,
        "team_api_id": _LONG,
        "team_long_name": _TEXT,
        "team_short_name": _TEXT,
    }
)
MATCH = _struct(
    {
        "id": _LONG,
        "country_id": _LONG,
        "league_id": _LONG,
        "season": _TEXT,
        "stage": _INT,
        "date": _TEXT,
        "match_api_id": _LONG,
        "home_team_api_id": _LONG,
        "away_team_api_id": _LONG,
        "home_team_goal": _INT,
        "away_team_goal": _INT,
        "card": _TEXT,
    }
)
MATCH_UPDATE = _concat_schemas(
    _struct({"update_id": _LONG, "changed_at": TimestampType()}), MATCH
)

# Event feed.
MATCH_DETAILS = _struct(
    {
        "match_id": _LONG,
        "match_date": _TEXT,
        "kick_off": _TEXT,
        "match_week": _LONG,
        "home_score": _LONG,
        "away_score": _LONG,
        "home_team": _struct({"home_team_id": _LONG, "home_team_name": _TEXT}),
        "away_team": _struct({"away_team_id": _LONG, "away_team_name": _TEXT}),
        "competition": _struct(
            {"competition_id": _LONG, "country_name": _TEXT, "competition_name": _TEXT}
        ),
        "season": _struct({"season_id": _LONG, "season_name": _TEXT}),
        "stadium": _ID_NAME_STRUCT,
        "last_updated": _TEXT,
    }
)
RAW_EVENT = _struct(
    {
        "id": _TEXT,
        "index": _LONG,
        "period": _LONG,
        "minute": _LONG,
        "second": _LONG,
        "type": _ID_NAME_STRUCT,
        "team": _ID_NAME_STRUCT,
        "player": _ID_NAME_STRUCT,
        "position": _ID_NAME_STRUCT,
        "location": ArrayType(_DOUBLE),
        "possession": _LONG,
        "possession_team": _ID_NAME_STRUCT,
        "play_pattern": _ID_NAME_STRUCT,
        "duration": _DOUBLE,
        "under_pressure": BooleanType(),
        "pass": _struct({"recipient": _ID_NAME_STRUCT, "outcome": _ID_NAME_STRUCT}),
        "shot": _struct({"outcome": _ID_NAME_STRUCT}),
        "related_events": ArrayType(_TEXT),
    }
)
# Loaded events also include the match_id of their source file.
EVENT = _concat_schemas(
    RAW_EVENT[:1],
    _struct({"match_id": _LONG}),
    StructType([field for field in RAW_EVENT[1:] if field.name != "related_events"]),
)

# News articles. The time column is "publish-time" in CSV files and the lake, but "publish_time" in table exports.
PUBLISH_TIME = "publish-time"
_ARTICLE_TEXT = _struct(
    {"link": _TEXT, "title": _TEXT, "content": _TEXT, "author": _TEXT, "source": _TEXT}
)
RAW_ARTICLE = _concat_schemas(_ARTICLE_TEXT, _struct({PUBLISH_TIME: _TEXT}))
ARTICLE = _concat_schemas(_ARTICLE_TEXT, _struct({"publish_time": _TEXT}))
WATCH_NAME = _struct({"name": _TEXT})

# Raw source files stored as text, one row per file.
FILE = _struct({"file_name": _TEXT, "delivered_at": TimestampType(), "body": _TEXT})
EVENT_FILE = _concat_schemas(FILE[:1], _struct({"match_id": _LONG}), FILE[1:])
