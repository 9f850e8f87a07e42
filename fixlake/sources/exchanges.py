"""Validate configs and resolve their dictionaries to determine which exchanges can be loaded."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from fixlake.dictionary.protocols import DictionaryFile, Protocols, store_dictionaries
from fixlake.dictionary.revisions import REVISION_SUFFIX
from fixlake.runtime.bounds import create_local_df, create_lookup_df
from fixlake.runtime.storage import Location, as_literal_glob
from fixlake.sources.configs import ExchangeConfig

BAD_CONFIG = "BAD_CONFIG"
BAD_DICTIONARY = "BAD_DICTIONARY"
NO_FILES = "NO_FILES"


class ExchangeRejection(NamedTuple):
    """The reason an exchange cannot be loaded."""

    status: str
    detail: str


@dataclass(frozen=True)
class Exchanges:
    """Exchange configs and their validation results. An exchange is *live* unless rejected.

    Attributes:
        protocols: the dictionaries of the live exchanges.
        revised: ``protocols`` with each dictionary replaced by its revision, if a valid one exists.
    """

    configs: Sequence[ExchangeConfig]
    refusals: Mapping[str, ExchangeRejection]
    protocols: Protocols
    revised: Protocols

    @property
    def live(self) -> list[ExchangeConfig]:
        """The configs of the exchanges that passed validation."""
        return [
            config
            for config in self.configs
            if config.exchange_name not in self.refusals
        ]

    def adjusted(
        self, transform: Callable[[ExchangeConfig], ExchangeConfig]
    ) -> "Exchanges":
        """Return a copy with ``transform`` applied to override each config's source or target."""
        return replace(self, configs=[transform(config) for config in self.configs])


def load_exchanges(
    spark: SparkSession,
    configs: Sequence[ExchangeConfig],
    dictionary_files: DataFrame | None = None,
) -> Exchanges:
    """Validate configs and load dictionaries from ``dictionary_files``, or storage if omitted."""
    paths = dictionary_paths(configs)
    if dictionary_files is None:
        dictionary_files = read_dictionary_files(spark, paths)
    stored_dictionaries, found_files = store_dictionaries(dictionary_files, paths)
    files = {
        path: DictionaryFile(path, "NOT_FOUND", "missing or empty") for path in paths
    } | found_files

    def resolve_revision(file: DictionaryFile) -> DictionaryFile:
        revision = files[file.dict_path + REVISION_SUFFIX]
        return revision if revision.loads else file

    rejections = {
        c.exchange_name: rejection
        for c in configs
        if (rejection := _get_rejection(c, files))
    }
    current_files = {
        config.exchange_name: tuple(files[path] for path in config.dictionary_paths)
        for config in configs
        if config.exchange_name not in rejections
    }
    revised_files = {
        name: tuple(map(resolve_revision, dicts))
        for name, dicts in current_files.items()
    }
    delimiters = {
        config.exchange_name: config.delimiter for config in configs if config.delimiter
    }
    protocols = Protocols(stored_dictionaries, current_files, delimiters)
    return Exchanges(
        configs, rejections, protocols, replace(protocols, files=revised_files)
    )


def dictionary_paths(configs: Sequence[ExchangeConfig]) -> set[str]:
    """Return the dictionary paths and candidate revision paths for all complete configs."""
    paths = {
        path
        for config in configs
        if config.complete
        for path in config.dictionary_paths
    }
    return paths | {path + REVISION_SUFFIX for path in paths}


def read_dictionary_files(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    """Read dictionaries as ``dict_path`` and ``file_bytes``, skipping paths that are not files."""
    locations = {path: Location(spark, path) for path in paths}
    existing = [
        (path, str(location))
        for path, location in locations.items()
        if location.is_file()
    ]
    if not existing:
        return create_local_df(spark, [], "dict_path string, file_bytes binary")
    return (
        spark.read.format("binaryFile")
        .load(sorted({as_literal_glob(location) for _, location in existing}))
        .join(
            create_lookup_df(spark, existing, "dict_path string, path string"), "path"
        )
        .selectExpr("dict_path", "content AS file_bytes")
    )


def _get_rejection(
    config: ExchangeConfig, files: Mapping[str, DictionaryFile]
) -> ExchangeRejection | None:
    if not config.complete:
        return ExchangeRejection(
            BAD_CONFIG, "the config must set dictionaries, source path and both tables"
        )
    for file in (files[path] for path in config.dictionary_paths):
        if not file.loads:
            return ExchangeRejection(
                BAD_DICTIONARY, f"{file.dict_path}: {file.status}: {file.detail}"
            )
    return None
