"""Per-exchange FIX protocols, defined by a single dictionary or a transport/application pair."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace
from functools import lru_cache
from typing import NamedTuple

from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, sha2

from fixlake.dictionary.files import OK, expand_dictionary_files
from fixlake.dictionary.rules import build_message_type_rules
from fixlake.functions.bulk import Members
from fixlake.functions.sql import is_in, literal, switch
from fixlake.functions.wire import SOH
from fixlake.runtime.bounds import (
    broadcast_within_limit,
    fits_broadcast,
    create_lookup_df,
)
from fixlake.runtime.scratch import materialize_once

TYPE_KEY = ["exchange_name", "msg_type"]
MEMBER_KEY = [*TYPE_KEY, "tag"]
FIELD_KEY = ["exchange_name", "layer", "tag"]


class DictionaryFile(NamedTuple):
    """Summary of a validated file. Files with the same ``digest`` validate messages identically."""

    dict_path: str
    status: str
    detail: str | None = None
    version: str | None = None
    message_types: int | None = None
    envelope_size: int | None = None
    content_size: int | None = None
    digest: str | None = None

    @property
    def loads(self) -> bool:
        """Whether the file passed validation."""
        return self.status == OK


def store_dictionaries(
    files_df: DataFrame, paths: Iterable[str]
) -> tuple[DataFrame, dict[str, DictionaryFile]]:
    """Validate and expand the files at ``paths``, returning the DataFrame and summaries by path.

    The result is materialized once per session and reused as long as the files are unchanged.
    """
    selected_df = files_df.filter(is_in("dict_path", sorted(paths)))
    cache_key = frozenset(
        selected_df.select("dict_path", sha2("file_bytes", 256)).collect()
    )
    expanded_df = materialize_once(
        files_df.sparkSession,
        cache_key,
        lambda: expand_dictionary_files(selected_df),
        "dictionaries",
    )
    summaries_df = expanded_df.selectExpr(
        "dict_path",
        "status",
        "detail",
        "version",
        "size(messages)",
        "octet_length(to_json(envelope))",
        "octet_length(to_json(struct(fields, messages)))",
        "sha2(to_json(struct(version, envelope, messages)), 256)",
    )
    return expanded_df, {
        row.dict_path: DictionaryFile(*row) for row in summaries_df.collect()
    }


@dataclass(frozen=True)
class Protocols:
    """Dictionaries for a set of exchanges, exposed as lookup tables for messages and fields.

    Attributes:
        stored: the expanded files returned by :func:`store_dictionaries`.
        files: maps each exchange name to its single dictionary or transport/application pair.
        delimiters: maps each exchange name to the delimiter its logs may use instead of SOH.
    """

    stored: DataFrame
    files: Mapping[str, tuple[DictionaryFile, ...]]
    delimiters: Mapping[str, str] = field(default_factory=dict)

    @property
    def exchange_names(self) -> list[str]:
        """The names of the included exchanges."""
        return list(self.files)

    @property
    def size(self) -> int:
        """An upper bound on the size of each lookup table, in bytes."""
        return sum(
            file.content_size + file.message_types * files[0].envelope_size
            for files in self.files.values()
            for file in files
        )

    def only(self, exchange_names: Iterable[str]) -> "Protocols":
        """Return a copy restricted to the given exchanges."""
        return replace(self, files={name: self.files[name] for name in exchange_names})

    def covers(self) -> str:
        """Return a SQL predicate that checks whether ``exchange_name`` is an included exchange."""
        return is_in("exchange_name", self.files)

    def expected_version(self, exchange_col: str = "exchange_name") -> str:
        """Return a SQL expression for the exchange's expected BeginString (tag 8)."""
        versions = {
            name: literal(files[0].version) for name, files in self.files.items()
        }
        return switch(exchange_col, versions, "string(NULL)")

    def with_soh(self, message: str, exchange_col: str = "exchange_name") -> str:
        """Return SQL that replaces the exchange's delimiter with SOH if the message has no SOH."""
        normalized_exprs = {
            name: f"IF(contains({message}, {SOH}), {message}, replace({message}, {delimiter}, {SOH}))"
            for name, delimiter in zip(
                self.delimiters, map(literal, self.delimiters.values())
            )
        }
        return switch(exchange_col, normalized_exprs, message)

    def lookup(self, lookup_df: DataFrame) -> DataFrame:
        """Prepare a lookup table for a join, broadcasting it if ``size`` is within the limit."""
        return broadcast_within_limit(lookup_df, self.size)

    def layers(self) -> DataFrame:
        """Return each exchange's files with their ``layer``: all, transport or application."""
        rows = [
            (name, layer, file.dict_path)
            for name, files in self.files.items()
            for layer, file in zip(
                ("transport", "application") if files[1:] else ("all",), files
            )
        ]
        schema = "exchange_name string, layer string, dict_path string"
        return self.stored.join(
            create_lookup_df(self.stored.sparkSession, rows, schema), "dict_path"
        )

    def message_types(self) -> DataFrame:
        """Return one row per exchange and message type with its ``members``, envelope first.

        The envelope (header and trailer) comes from the transport dictionary. If both layers
        define a message type, the application layer takes precedence.
        """
        file_struct = "struct(layer, dict_path, version, envelope, messages)"
        layer_pairs_df = (
            self.layers()
            .groupBy("exchange_name")
            .agg(
                expr(
                    f"first({file_struct}) FILTER (WHERE layer != 'application') AS transport"
                ),
                expr(
                    f"first({file_struct}) FILTER (WHERE layer = 'application') AS application"
                ),
            )
        )
        is_overridden = (
            "coalesce(array_contains(application.messages.msg_type, msg_type), FALSE)"
        )
        return (
            layer_pairs_df.selectExpr(
                "*", "explode(array(transport, application)) AS file"
            )
            .selectExpr("*", "inline(file.messages)")
            .filter(f"file.layer = 'application' OR NOT {is_overridden}")
            .selectExpr(
                *TYPE_KEY,
                "name AS msg_name",
                "category AS msg_cat",
                "file.layer",
                "file.dict_path",
                "transport.version AS begin_string",
                "concat(transport.envelope, members) AS members",
            )
        )

    def rules(self) -> DataFrame:
        """Return the validation rules per exchange and message type, materialized only once."""
        cache_key = tuple(
            (name, *(f.digest for f in files)) for name, files in self.files.items()
        )

        def build_rules() -> DataFrame:
            return build_message_type_rules(self.message_types(), *TYPE_KEY)

        return materialize_once(
            self.stored.sparkSession, cache_key, build_rules, "rules"
        )

    def shared_members(self) -> Broadcast | None:
        """Broadcast the rules in columnar form, or return None if they exceed the size limit."""
        can_broadcast = fits_broadcast(self.stored.sparkSession, self.size)
        return _broadcast_members(self.rules()) if can_broadcast else None

    def member_fields(self) -> DataFrame:
        """Return one row per exchange, message type and tag, using the tag's first occurrence.

        ``layer`` is the layer that defines the field, and ``coded`` is true if it has enum values.
        """
        return (
            self.message_types()
            .selectExpr(
                *TYPE_KEY,
                "layer",
                "members.field.tag AS tags",
                "filter(members, member -> member.required).field.tag AS required_tags",
                "posexplode(members) AS (place, member)",
            )
            .filter("array_position(tags, member.field.tag) = place + 1")
            .selectExpr(
                *TYPE_KEY,
                "member.field.tag",
                "member.field.name AS field_name",
                "member.field.fix_type",
                "member.field.coded",
                "array_contains(required_tags, member.field.tag) <=> TRUE AS required",
                "IF(layer = 'all' OR member.scope = 'message', layer, 'transport') AS layer",
            )
        )

    def field_definitions(self) -> DataFrame:
        """Return the field definitions per exchange and layer, including unused fields."""
        return self.layers().selectExpr("exchange_name", "layer", "inline(fields)")

    def codes(self) -> DataFrame:
        """Return each enum ``value`` and description per field, keeping the first of duplicates."""
        return (
            self.field_definitions()
            .selectExpr("*", "posexplode(codes) AS (place, listed)")
            .filter("array_position(codes.code, listed.code) = place + 1")
            .selectExpr(*FIELD_KEY, "listed.code AS value", "listed.description")
        )


@lru_cache(maxsize=16)
def _broadcast_members(rules: DataFrame) -> Broadcast:
    return rules.sparkSession.sparkContext.broadcast(Members.collect(rules))
