"""The catalogue: current specs, release resolution, file-name expansion and paths.

A collection is identified by (source, name, secondary_id); ``secondary_id`` is the species
of a genome and ``''`` for databases (NULL is read as ``''`` so key joins match). Each
collection declares how its newest release is found (its *layout*):

* ``build``: the listed directory with the highest version number (or a pinned id);
* ``release`` / ``versioned``: the newest release directory above a version floor that holds a
  required entry; ``release`` genomes also name an assembly found in the listed file names;
* ``quarterly``: volumes named by an alias file, fetched again every calendar quarter;
* ``current``: always the provider's current release.

Matching listing entries against a spec's version regex must not pair every spec with every
entry of a shared directory. Candidates are therefore joined on the regex's literal prefix:
each entry is cut at the few distinct prefix lengths that specs of its directory use, and the
full regex is applied only to entries whose prefix already agrees.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seqlake.functions import quarter_label
from seqlake.session import ensure_checkpoint_dir, read_table
from seqlake.sources.control import read_alias_volumes, read_manifests
from seqlake.sources.listing import scan_listing

SPEC_KEY = ["source", "name", "secondary_id"]
FILE_ROW_KEY = [*SPEC_KEY, "ordinal"]

# Characters that end the literal prefix of a regular expression.
REGEX_META = r"\\.^$|?*+()\[\]{}"

# Names standing for a whole file name, and placeholders replaced inside names.
WHOLE_NAME_PLACEHOLDERS = ["SNPFILE", "UNZIPPEDSNPFILE", "GENOME_FASTA_GZ", "GENOME_FASTA"]
INNER_PLACEHOLDERS = ["PRIMARYID_PLACEHOLDER", "RELEASE_PLACEHOLDER"]


def latest_collection_specs(collections: DataFrame) -> DataFrame:
    """The newest declaration of each collection, with the number of declarations.

    One row per (source, name, secondary_id); the row with the greatest ``declared_at``, ties
    going to the greatest ``collection_id``. All spec fields of that row are kept.
    """
    keyed = collections.withColumn("secondary_id", F.coalesce(F.col("secondary_id"), F.lit("")))
    cols = [c for c in keyed.columns if c not in SPEC_KEY]
    latest = keyed.groupBy(*SPEC_KEY).agg(
        F.max_by(F.struct(*cols), F.struct("declared_at", "collection_id")).alias("_spec"),
        F.count("*").cast("bigint").alias("declarations"),
    )
    return latest.select(
        F.col("_spec.collection_id").alias("collection_id"), *SPEC_KEY,
        *[F.col(f"_spec.{c}").alias(c) for c in cols if c != "collection_id"], "declarations",
    )


def literal_prefix(regex: Column) -> Column:
    """The text every match of ``regex`` (anchored at the start) must begin with."""
    head = F.regexp_extract(regex, f"^[^{REGEX_META}]*", 0)
    following = F.substring(regex, F.length(head) + 1, 1)
    optional_last = following.isin("?", "*", "{")
    trimmed = F.when(optional_last, F.substring(head, F.lit(1), F.length(head) - 1)).otherwise(head)
    return F.when(regex.contains("|"), F.lit("")).otherwise(trimmed)


def _regex_candidates(specs: DataFrame, entries: DataFrame, parent: Column, regex: Column) -> DataFrame:
    """Pairs (spec, entry) where the entry sits in ``parent`` and its name matches ``regex``
    at its start; returns spec columns, entry columns prefixed ``e_`` and ``_group``."""
    s = specs.select("*", parent.alias("_parent"), regex.alias("_regex")).select(
        "*", literal_prefix(F.col("_regex")).alias("_prefix")
    ).select("*", F.length("_prefix").alias("_plen"))
    lengths = s.select(F.col("source").alias("_lsource"), F.col("_parent").alias("_lparent"), "_plen").distinct()
    e = entries.select(
        F.col("source").alias("_esource"),
        F.col("parent").alias("_eparent"),
        *[F.col(c).alias(f"e_{c}") for c in entries.columns],
    )
    keyed = e.join(
        lengths, (F.col("_esource") == F.col("_lsource")) & (F.col("_eparent") == F.col("_lparent"))
    ).select(*e.columns, F.col("_plen").alias("_eplen"), F.substring("e_name", F.lit(1), F.col("_plen")).alias("_key"))
    pairs = s.join(
        keyed,
        (s["source"] == keyed["_esource"])
        & (s["_parent"] == keyed["_eparent"])
        & (s["_plen"] == keyed["_eplen"])
        & (s["_prefix"] == keyed["_key"]),
    )
    matched = pairs.where(F.expr("e_name rlike concat('^(?:', _regex, ')')"))
    return matched.select(
        *[c for c in matched.columns if not c.startswith("_e") and c != "_key"],
        F.expr("regexp_extract(e_name, concat('^(?:', _regex, ')'), 1)").alias("_group"),
    )


def _best(cands: DataFrame, key: list[str], value: str, name: str) -> DataFrame:
    """Per key: the highest ``value``, ties broken by the smallest ``name`` (one aggregation)."""
    order = F.struct((-F.col(value)).alias("_neg"), F.col(name).alias("_n"))
    return cands.groupBy(*key).agg(
        F.min_by(F.struct(F.col(name).alias("n"), F.col(value).alias("v")), order).alias("_b")
    ).select(*key, F.col("_b.n").alias("_best_name"), F.col("_b.v").alias("_best_value"))


def latest_version(specs: DataFrame, entries: DataFrame) -> DataFrame:
    """Genome build per build-layout spec: pinned id, else the highest listed version."""
    build = specs.where(F.col("layout") == "build")
    dirs = entries.where(F.col("is_dir"))
    cands = _regex_candidates(build, dirs, F.col("search_dir"), F.col("version_regex"))
    cands = cands.select(*SPEC_KEY, "e_name", F.col("_group").try_cast("bigint").alias("version"), "excluded_version")
    cands = cands.where(
        F.col("version").isNotNull()
        & (F.col("excluded_version").isNull() | (F.col("version").cast("double") != F.col("excluded_version")))
    )
    best = _best(cands, SPEC_KEY, "version", "e_name")
    out = build.select(*SPEC_KEY, "pinned_id").join(best, SPEC_KEY, "left")
    pinned = F.col("pinned_id").isNotNull()
    primary = F.when(pinned, F.col("pinned_id")).otherwise(F.col("_best_name"))
    return out.select(
        *SPEC_KEY,
        primary.alias("primary_id"),
        F.when(pinned, F.lit(None)).otherwise(F.col("_best_value")).cast("bigint").alias("version"),
        F.when(primary.isNull(), F.lit("no listed build matches the version rule")).alias("error"),
    )


SNP_FILE_RULE = r"^snp([0-9]{3,}).txt.gz"


def latest_snp_file(specs: DataFrame, entries: DataFrame, builds: DataFrame) -> DataFrame:
    """Newest variant table file of each chosen build declaring ``SNPFILE``."""
    declared = specs.where(F.col("layout") == "build").select(
        *SPEC_KEY, "search_dir", F.explode("files").alias("f")
    ).where(F.col("f.filename") == "SNPFILE")
    wanted = declared.join(
        builds.where(F.col("primary_id").isNotNull()).select(*SPEC_KEY, "primary_id"), SPEC_KEY
    ).groupBy(*SPEC_KEY, "primary_id").agg(
        F.min_by(F.concat_ws("/", "search_dir", "primary_id", F.col("f.subdir")), F.col("f.ordinal")).alias("_dir")
    )
    files = entries.where(~F.col("is_dir") & F.col("name").rlike(SNP_FILE_RULE)).select(
        F.col("source").alias("_fsource"),
        F.col("parent").alias("_fdir"),
        F.col("name").alias("_file"),
        F.regexp_extract("name", SNP_FILE_RULE, 1).cast("decimal(38,0)").alias("_v"),
    )
    joined = wanted.join(files, (F.col("source") == F.col("_fsource")) & (F.col("_dir") == F.col("_fdir")))
    best = _best(joined, [*SPEC_KEY, "primary_id"], "_v", "_file")
    out = wanted.join(best, [*SPEC_KEY, "primary_id"], "left")
    return out.select(
        *SPEC_KEY,
        "primary_id",
        F.col("_best_name").alias("snp_file"),
        F.regexp_replace("_best_name", r"\.gz$", "").alias("unzipped"),
        F.col("_best_value").try_cast("bigint").alias("version"),
        F.when(F.col("_best_name").isNull(), F.lit("no listed variant table file")).alias("error"),
    )


def latest_complete_release(specs: DataFrame, entries: DataFrame) -> DataFrame:
    """Newest release directory above the floor that holds the required entry."""
    rel = specs.where(F.col("layout").isin("release", "versioned"))
    dirs = entries.where(F.col("is_dir"))
    cands = _regex_candidates(rel, dirs, F.col("search_dir"), F.col("version_regex"))
    cands = cands.select(
        *SPEC_KEY, "search_dir", "required_regex", "min_version", "min_inclusive",
        F.col("e_name").alias("cand"), F.col("_group").try_cast("double").alias("version"),
    ).where(F.col("version").isNotNull())
    floor_ok = F.col("min_version").isNull() | F.when(
        F.coalesce(F.col("min_inclusive"), F.lit(False)), F.col("version") >= F.col("min_version")
    ).otherwise(F.col("version") > F.col("min_version"))
    cands = cands.where(floor_ok).select("*", F.concat_ws("/", "search_dir", "cand").alias("_child_parent"))
    children = entries.select(
        F.col("source").alias("_csource"), F.col("parent").alias("_cparent"), F.col("name").alias("_child")
    )
    holding = cands.join(
        children, (cands["source"] == children["_csource"]) & (cands["_child_parent"] == children["_cparent"])
    ).where(F.expr("_child rlike concat('^(?:', required_regex, ')$')")).select(*SPEC_KEY, "cand", "version").distinct()
    best = _best(holding, SPEC_KEY, "version", "cand")
    out = rel.select(*SPEC_KEY).join(best, SPEC_KEY, "left")
    return out.select(
        *SPEC_KEY,
        F.col("_best_name").alias("release"),
        F.col("_best_value").alias("release_number"),
        F.when(F.col("_best_name").isNull(), F.lit("no complete release above the version floor")).alias("error"),
    )


def _quote(c: Column) -> Column:
    return F.concat(F.lit(r"\Q"), c, F.lit(r"\E"))


def resolve_assembly(specs: DataFrame, entries: DataFrame, releases: DataFrame) -> DataFrame:
    """Assembly name of each release-layout genome from its listed sequence file."""
    rel = specs.where(F.col("layout") == "release").join(
        releases.where(F.col("release").isNotNull()).select(*SPEC_KEY, "release"), SPEC_KEY
    )
    files = rel.select(*SPEC_KEY, "search_dir", "release", F.explode("files").alias("f"))
    kind = F.when(F.col("f.filename").contains("dna_sm.primary_assembly"), "primary_assembly").when(
        F.col("f.filename").contains("dna_sm.toplevel"), "toplevel"
    )
    dna = files.select("*", kind.alias("dna_kind")).where(F.col("dna_kind").isNotNull())
    pick = dna.groupBy(*SPEC_KEY, "search_dir", "release").agg(
        F.min_by(
            F.struct("dna_kind", F.col("f.filename").alias("template"), F.col("f.subdir").alias("subdir")),
            F.struct(F.when(F.col("dna_kind") == "primary_assembly", 0).otherwise(1), F.col("f.ordinal")),
        ).alias("d")
    ).select(*SPEC_KEY, "search_dir", "release", "d.*")
    parts = F.split(F.col("template"), "PRIMARYID_PLACEHOLDER", 2)
    pattern = F.concat(F.lit("^"), _quote(F.get(parts, 0)), F.lit("(.+)"), _quote(F.get(parts, 1)), F.lit("$"))
    pick = pick.select(
        "*", F.concat_ws("/", "search_dir", "release", F.when(F.col("subdir") != "", F.col("subdir"))).alias("_dir"),
        pattern.alias("_pattern"),
    )
    listed = entries.where(~F.col("is_dir")).select(
        F.col("source").alias("_s"), F.col("parent").alias("_ldir"), F.col("name").alias("_file")
    )
    joined = pick.join(listed, (pick["source"] == listed["_s"]) & (pick["_dir"] == listed["_ldir"]))
    matched = joined.where(F.expr("_file rlike _pattern")).groupBy(*SPEC_KEY).agg(F.min("_file").alias("_first"))
    out = pick.join(matched, SPEC_KEY, "left")
    assembly = F.when(F.col("_first").isNotNull(), F.expr("regexp_extract(_first, _pattern, 1)"))
    return out.select(
        *SPEC_KEY,
        "release",
        assembly.alias("assembly"),
        "dna_kind",
        F.when(F.col("_first").isNull(), F.lit("no listed sequence file for the assembly")).alias("error"),
    )


def _alias_volumes(control_lines: DataFrame) -> DataFrame:
    """Alias volumes keyed by (source, name): the alias file's first path part and its stem.
    When a collection has several alias files, the smallest alias path is used."""
    volumes = read_alias_volumes(control_lines).select(
        F.split("alias", "/").getItem(0).alias("source"), F.col("collection").alias("name"),
        "alias", "position", "archive", "digest",
    )
    first_alias = volumes.groupBy("source", "name").agg(F.min("alias").alias("alias"))
    return volumes.join(first_alias, ["source", "name", "alias"])


def resolve_releases(
    specs: DataFrame,
    entries: DataFrame,
    control_lines: DataFrame,
    builds: DataFrame | None = None,
    releases: DataFrame | None = None,
    assemblies: DataFrame | None = None,
) -> DataFrame:
    """Primary id (and release directory) of every current spec, by its layout's rule.

    ``builds``, ``releases`` and ``assemblies`` may be passed in when already computed. The
    result keeps ``type`` and ``release_number`` for later steps.
    """
    builds = builds if builds is not None else latest_version(specs, entries)
    releases = releases if releases is not None else latest_complete_release(specs, entries)
    assemblies = assemblies if assemblies is not None else resolve_assembly(specs, entries, releases)
    with_alias = _alias_volumes(control_lines).select("source", "name").distinct().select(
        "source", "name", F.lit(True).alias("_has_alias"))
    out = (
        specs.select(*SPEC_KEY, "layout", "type")
        .join(builds.select(*SPEC_KEY, F.col("primary_id").alias("_build"), F.col("error").alias("_build_err")), SPEC_KEY, "left")
        .join(releases.select(*SPEC_KEY, F.col("release").alias("_rel"), "release_number", F.col("error").alias("_rel_err")), SPEC_KEY, "left")
        .join(assemblies.select(*SPEC_KEY, F.col("assembly").alias("_asm"), F.col("error").alias("_asm_err")), SPEC_KEY, "left")
        .join(with_alias, ["source", "name"], "left")
    )
    layout = F.col("layout")
    primary = (
        F.when(layout == "build", F.col("_build"))
        .when(layout == "release", F.col("_asm"))
        .when(layout == "versioned", F.col("_rel"))
        .when(layout.isin("quarterly", "current"), F.col("name"))
    )
    release = F.when(layout.isin("release", "versioned"), F.col("_rel"))
    error = (
        F.when(layout == "build", F.col("_build_err"))
        .when(layout == "versioned", F.col("_rel_err"))
        .when(layout == "release", F.coalesce(F.col("_rel_err"), F.col("_asm_err"),
                                              F.when(F.col("_asm").isNull(), F.lit("no assembly"))))
        .when((layout == "quarterly") & F.col("_has_alias").isNull(), F.lit("no alias file with volumes"))
        .when(~layout.isin("build", "release", "versioned", "quarterly", "current"), F.lit("unknown layout"))
    )
    return out.select(
        *SPEC_KEY,
        "layout",
        primary.alias("primary_id"),
        release.alias("release"),
        error.alias("error"),
        "type",
        F.when(layout.isin("release", "versioned"), F.col("release_number")).alias("release_number"),
    )


def expand_names(name: Column, resolved: dict[str, Column]) -> tuple[Column, Column]:
    """(expanded name, error) for a declared name using resolved values (NULL if unknown).

    ``resolved`` holds columns ``snp_file``, ``unzipped``, ``primary_id``, ``assembly`` and
    ``release_text``.
    """
    whole = (
        F.when(name == "SNPFILE", resolved["snp_file"])
        .when(name == "UNZIPPEDSNPFILE", resolved["unzipped"])
        .when(name == "GENOME_FASTA_GZ", F.concat(resolved["primary_id"], F.lit(".fa.gz")))
        .when(name == "GENOME_FASTA", F.concat(resolved["primary_id"], F.lit(".fa")))
    )
    is_whole = name.isin(*WHOLE_NAME_PLACEHOLDERS)
    has_asm = name.contains("PRIMARYID_PLACEHOLDER")
    has_rel = name.contains("RELEASE_PLACEHOLDER")
    sub = F.when(has_asm, F.replace(name, F.lit("PRIMARYID_PLACEHOLDER"), F.coalesce(resolved["assembly"], F.lit("")))).otherwise(name)
    sub = F.when(has_rel, F.replace(sub, F.lit("RELEASE_PLACEHOLDER"), F.coalesce(resolved["release_text"], F.lit("")))).otherwise(sub)
    expanded = F.when(is_whole, whole).otherwise(sub)
    error = F.when(is_whole & whole.isNull(), F.concat(F.lit("unresolved placeholder "), name)).when(
        has_asm & resolved["assembly"].isNull(), F.lit("unresolved placeholder PRIMARYID_PLACEHOLDER")
    ).when(has_rel & resolved["release_text"].isNull(), F.lit("unresolved placeholder RELEASE_PLACEHOLDER"))
    return F.when(error.isNull(), expanded), error


def resolved_values() -> dict[str, Column]:
    """The columns ``expand_names`` reads, over a row of resolve_releases + latest_snp_file."""
    return {
        "snp_file": F.col("snp_file"),
        "unzipped": F.col("unzipped"),
        "primary_id": F.col("primary_id"),
        "assembly": F.when(F.col("layout") == "release", F.col("primary_id")),
        "release_text": F.col("release_number").cast("bigint").cast("string"),
    }


EXPANDED_COLUMNS = [*SPEC_KEY, "primary_id", "ordinal", "template", "filename", "subdir", "manifest", "checksum_type", "error"]


def expand_templates(
    specs: DataFrame,
    entries: DataFrame,
    control_lines: DataFrame,
    resolved: DataFrame | None = None,
    snp: DataFrame | None = None,
) -> DataFrame:
    """One row per file of each resolved collection, with real names.

    ``resolved`` (resolve_releases) and ``snp`` (latest_snp_file) may be passed in. Besides
    the listed columns the rows keep layout, type, release and search_dir for path building.
    """
    if resolved is None:
        resolved = resolve_releases(specs, entries, control_lines)
    resolved = resolved.where(F.col("error").isNull()).drop("error")
    if snp is None:
        snp = latest_snp_file(specs, entries, latest_version(specs, entries))
    snp = snp.select(*SPEC_KEY, "snp_file", "unzipped")
    base = resolved.join(specs.select(*SPEC_KEY, "files", "search_dir"), SPEC_KEY).join(snp, SPEC_KEY, "left")
    extra = ["layout", "type", "release", "search_dir"]
    declared = base.where(F.col("layout") != "quarterly").select(
        *SPEC_KEY, *extra, "primary_id", "release_number", "snp_file", "unzipped", F.explode("files").alias("f"),
    )
    filename, error = expand_names(F.col("f.filename"), resolved_values())
    expanded = declared.select(
        *SPEC_KEY, "primary_id",
        F.col("f.ordinal").alias("ordinal"),
        F.col("f.filename").alias("template"),
        filename.alias("filename"),
        F.col("f.subdir").alias("subdir"),
        F.col("f.manifest").alias("manifest"),
        F.col("f.checksum_type").alias("checksum_type"),
        error.alias("error"),
        *extra,
    )
    quarterly = base.where(F.col("layout") == "quarterly")
    first_subdir = quarterly.select(
        *SPEC_KEY, F.array_min(F.transform("files", lambda f: F.struct(f["ordinal"], f["subdir"])))["subdir"].alias("_subdir")
    )
    vol_rows = quarterly.join(first_subdir, SPEC_KEY).join(_alias_volumes(control_lines), ["source", "name"]).select(
        *SPEC_KEY, "primary_id",
        F.col("position").alias("ordinal"),
        F.col("archive").alias("template"),
        F.col("archive").alias("filename"),
        F.col("_subdir").alias("subdir"),
        F.col("digest").alias("manifest"),
        F.lit("md5").alias("checksum_type"),
        F.lit(None).cast("string").alias("error"),
        *extra,
    )
    return expanded.unionByName(vol_rows)


def _join_path(*parts: Column) -> Column:
    """Parts joined by '/', empty or NULL parts left out with their slash."""
    return F.concat_ws("/", *[F.when(p != "", p) for p in parts])


PATH_COLUMNS = [*SPEC_KEY, "ordinal", "filename", "remote_path", "manifest_path", "local_path"]


def resolve_paths(expanded: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Remote path, manifest path and local path (relative to a local root) of each file.

    Remote: build S/P/D/F, release S/R/D/F, versioned S/R/F, quarterly D/F, current S/D/F.
    Local: build <source>/<species>/P/F, release <source>/R/<species lower-cased>/F,
    versioned <source>/P/F, quarterly <source>/<name>/<YYYY-Q of as_of>/F, current
    <source>/<name>/F. Rows keep layout, type, primary_id, template, manifest, checksum_type.
    """
    as_of = as_of if as_of is not None else F.current_date()
    rows = expanded.where(F.col("error").isNull())
    layout = F.col("layout")
    s, d, f, p, r = (F.col(c) for c in ("search_dir", "subdir", "filename", "primary_id", "release"))
    remote = (
        F.when(layout == "build", _join_path(s, p, d, f))
        .when(layout == "release", _join_path(s, r, d, f))
        .when(layout == "versioned", _join_path(s, r, f))
        .when(layout == "quarterly", _join_path(d, f))
        .otherwise(_join_path(s, d, f))
    )
    src, species, name = F.col("source"), F.col("secondary_id"), F.col("name")
    local = (
        F.when(layout == "build", _join_path(src, species, p, f))
        .when(layout == "release", _join_path(src, r, F.lower(species), f))
        .when(layout == "versioned", _join_path(src, p, f))
        .when(layout == "quarterly", _join_path(src, name, quarter_label(as_of), f))
        .otherwise(_join_path(src, name, f))
    )
    with_remote = rows.select("*", remote.alias("remote_path"), local.alias("local_path"))
    directory = F.regexp_replace(F.col("remote_path"), "/?[^/]*$", "")
    manifest_path = F.when(F.col("manifest").isNotNull() & (F.col("manifest") != ""),
                           _join_path(directory, F.col("manifest")))
    return with_remote.select(
        *SPEC_KEY, "ordinal", "filename", "remote_path", manifest_path.alias("manifest_path"), "local_path",
        "layout", "type", "primary_id", "template", "manifest", "checksum_type",
    )


MATCH_COLUMNS = [*SPEC_KEY, "ordinal", "filename", "manifest_path", "remote_checksum", "line_no", "error"]


def match_checksums(paths: DataFrame, control_lines: DataFrame) -> DataFrame:
    """Published checksum of each file with a manifest: the first manifest line naming it.

    The join key is (manifest, base name of the listed name), so each file meets only the
    lines that can name it, however long the manifest. Rows keep local_path and checksum_type.
    """
    files = paths.where(F.col("manifest_path").isNotNull()).select(
        *SPEC_KEY, "ordinal", "filename", "manifest_path", "local_path", "checksum_type",
        F.concat_ws("/", "source", "manifest_path").alias("_manifest"),
        F.substring_index("filename", "/", -1).alias("_base"),
    )
    lines = read_manifests(control_lines).where(F.col("name").isNotNull()).select(
        F.col("manifest").alias("_manifest"),
        F.substring_index("name", "/", -1).alias("_base"),
        F.col("name").alias("_name"),
        F.col("line_no").alias("_line_no"),
        F.col("checksum").alias("_checksum"),
    )
    naming = files.join(lines, ["_manifest", "_base"]).where(
        (F.col("_name") == F.col("filename")) | F.col("_name").endswith(F.concat(F.lit("/"), F.col("filename")))
    )
    first = naming.groupBy(*FILE_ROW_KEY).agg(F.min_by(F.struct("_checksum", "_line_no"), "_line_no").alias("_first"))
    out = files.join(first, FILE_ROW_KEY, "left")
    return out.select(
        *SPEC_KEY, "ordinal", "filename", "manifest_path",
        F.col("_first._checksum").alias("remote_checksum"),
        F.col("_first._line_no").cast("int").alias("line_no"),
        F.when(F.col("_first").isNull(), F.lit("manifest has no line naming the file")).alias("error"),
        "local_path", "checksum_type",
    )


class CatalogueInputs:
    """The catalogue tables of one folder and the resolution steps built on them.

    Each step is computed once and checkpointed to the shared checkpoint folder: the catalogue
    is small, and cutting lineage keeps the plans of later steps (which join many of the
    earlier ones) small and lets a lost executor resume from saved results.
    """

    def __init__(self, spark: SparkSession, folder: str):
        ensure_checkpoint_dir(spark)
        self.spark = spark
        self.folder = folder
        self.collections = read_table(spark, folder, "collections")
        self.control_lines = read_table(spark, folder, "control_lines")
        self.local_files = read_table(spark, folder, "local_files")
        self.listing = read_table(spark, folder, "listing")
        self._cache: dict[str, DataFrame] = {}

    def _saved(self, key: str, build) -> DataFrame:
        if key not in self._cache:
            self._cache[key] = build().checkpoint()
        return self._cache[key]

    @property
    def specs(self) -> DataFrame:
        return self._saved("specs", lambda: latest_collection_specs(self.collections))

    @property
    def entries(self) -> DataFrame:
        return self._saved("entries", lambda: scan_listing(self.listing))

    @property
    def builds(self) -> DataFrame:
        return self._saved("builds", lambda: latest_version(self.specs, self.entries))

    @property
    def releases(self) -> DataFrame:
        return self._saved("releases", lambda: latest_complete_release(self.specs, self.entries))

    @property
    def assemblies(self) -> DataFrame:
        return self._saved("assemblies", lambda: resolve_assembly(self.specs, self.entries, self.releases))

    @property
    def snp_files(self) -> DataFrame:
        return self._saved("snp", lambda: latest_snp_file(self.specs, self.entries, self.builds))

    @property
    def resolved(self) -> DataFrame:
        return self._saved("resolved", lambda: resolve_releases(
            self.specs, self.entries, self.control_lines, self.builds, self.releases, self.assemblies))

    def expanded(self) -> DataFrame:
        return self._saved("expanded", lambda: expand_templates(
            self.specs, self.entries, self.control_lines, self.resolved, self.snp_files))

    def paths(self, as_of: Column | None = None) -> DataFrame:
        if as_of is not None:
            return resolve_paths(self.expanded(), as_of).checkpoint()
        return self._saved("paths", lambda: resolve_paths(self.expanded()))

    def checksums(self, as_of: Column | None = None) -> DataFrame:
        if as_of is not None:
            return match_checksums(self.paths(as_of), self.control_lines).checkpoint()
        return self._saved("checksums", lambda: match_checksums(self.paths(), self.control_lines))


SPEC_COLUMNS = ["collection_id", *SPEC_KEY, "layout", "type", "declared_at", "declarations"]


def latest_specs_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Current spec of every collection in ``collections``."""
    return latest_collection_specs(read_table(spark, folder, "collections")).select(*SPEC_COLUMNS)


def latest_version_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Chosen genome build of every build-layout collection."""
    return CatalogueInputs(spark, folder).builds


def latest_snp_file_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Chosen variant table file of every build declaring one."""
    return CatalogueInputs(spark, folder).snp_files


def latest_release_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Chosen release directory of every release and versioned collection."""
    return CatalogueInputs(spark, folder).releases


def assembly_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Assembly name of every release-layout genome."""
    return CatalogueInputs(spark, folder).assemblies


def releases_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Primary id of every collection."""
    return CatalogueInputs(spark, folder).resolved.select(*SPEC_KEY, "layout", "primary_id", "release", "error")


def expanded_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Real file names of every resolved collection."""
    return CatalogueInputs(spark, folder).expanded().select(*EXPANDED_COLUMNS)


def paths_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Remote, manifest and local paths of every expanded file."""
    return CatalogueInputs(spark, folder).paths().select(*PATH_COLUMNS)


def checksums_matched_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Published checksum of every expanded file that has a manifest."""
    return CatalogueInputs(spark, folder).checksums().select(*MATCH_COLUMNS)
