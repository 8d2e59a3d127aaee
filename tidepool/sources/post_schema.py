"""The full nested schema of a feed post, for binding records to typed rows.

Spark structs cannot recurse, so the nested ``retweeted_status`` / ``quoted_status`` posts are
unrolled ``depth`` levels deep; below that (and for ``user.status``) they stay raw JSON text.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

_S, _L, _I, _B = StringType(), LongType(), IntegerType(), BooleanType()


def _struct(**fields: DataType) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields.items()])


_INDICES = ArrayType(_I)
HASHTAG = _struct(indices=_INDICES, text=_S)
URL = _struct(display_url=_S, expanded_url=_S, indices=_INDICES, url=_S)
USER_MENTION = _struct(id=_L, id_str=_S, indices=_INDICES, name=_S, screen_name=_S)
SIZE = _struct(h=_I, w=_I, resize=_S)
SIZES = _struct(thumb=SIZE, large=SIZE, medium=SIZE, small=SIZE)
MEDIA = _struct(
    display_url=_S, expanded_url=_S, id=_L, id_str=_S, indices=_INDICES, media_url=_S, media_url_https=_S,
    sizes=SIZES, source_status_id=_L, source_status_id_str=_S, type=_S, url=_S,
)
ENTITIES = _struct(
    hashtags=ArrayType(HASHTAG), media=ArrayType(MEDIA), urls=ArrayType(URL), user_mentions=ArrayType(USER_MENTION)
)
BOUNDING_BOX = _struct(coordinates=ArrayType(ArrayType(ArrayType(FloatType()))), type=_S)
PLACE = _struct(
    attributes=MapType(_S, _S), bounding_box=BOUNDING_BOX, country=_S, country_code=_S, full_name=_S, id=_S,
    name=_S, place_type=_S, url=_S,
)
COORDINATES = _struct(coordinates=ArrayType(FloatType()), type=_S)
CONTRIBUTOR = _struct(id=_L, id_str=_S, screen_name=_S)

_USER_INTS = ("favourites_count", "followers_count", "friends_count", "listed_count", "statuses_count", "utc_offset")
_USER_BOOLS = (
    "contributors_enabled", "default_profile", "default_profile_image", "geo_enabled", "is_translator",
    "profile_background_tile", "profile_use_background_image", "protected", "verified", "follow_request_sent",
    "following", "notifications", "show_all_inline_media",
)
_USER_STRINGS = (
    "created_at", "id_str", "lang", "name", "screen_name", "profile_background_color",
    "profile_background_image_url", "profile_background_image_url_https", "profile_image_url",
    "profile_image_url_https", "profile_link_color", "profile_sidebar_border_color", "profile_sidebar_fill_color",
    "profile_text_color", "description", "location", "profile_banner_url", "time_zone", "url",
    "withheld_in_countries", "withheld_scope",
)
USER = StructType(
    [StructField("id", _L, True)]
    + [StructField(n, _I, True) for n in _USER_INTS]
    + [StructField(n, _B, True) for n in _USER_BOOLS]
    + [StructField(n, _S, True) for n in _USER_STRINGS]
    + [StructField("entities", ENTITIES, True), StructField("status", _S, True)]
)


def post_schema(depth: int = 2) -> StructType:
    """Schema of a post whose nested retweet / quote is unrolled ``depth`` levels (raw JSON below)."""
    nested: DataType = _S if depth <= 0 else post_schema(depth - 1)
    return _struct(
        id=_L, in_reply_to_status_id=_L, in_reply_to_user_id=_L, quoted_status_id=_L,
        retweet_count=_I, favorite_count=_I,
        truncated=_B, favorited=_B, possibly_sensitive=_B, retweeted=_B, withheldCopyright=_B,
        id_str=_S, source=_S, text=_S, in_reply_to_screen_name=_S, in_reply_to_status_id_str=_S,
        in_reply_to_user_id_str=_S, lang=_S, quoted_status_id_str=_S, withheldScope=_S,
        created_at=_S, filter_level=_S, annotations=_S, geo=_S,
        current_user_retweet=MapType(_S, _S), scopes=MapType(_S, _S), withheldInCountries=ArrayType(_S),
        user=USER, entities=ENTITIES, coordinates=COORDINATES, place=PLACE, contributors=ArrayType(CONTRIBUTOR),
        quoted_status=nested, retweeted_status=nested,
    )
