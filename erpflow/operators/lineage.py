"""Lineage over data-warehouse metadata: data flows, field mappings, process chains.

The inputs are metadata tables: transformations (edges ``sourcename ->
targetname``), data transfer processes, load packages, transformation rule
fields, process-chain definitions, run logs and texts. Every function accepts
whole landscapes (many seeds, chains, transformations) at once, so one Spark
job answers for all objects.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erpflow.functions.exprs import like_any, like_pattern
from erpflow.operators.graph import edges_on_cycles, reachable_edges, waves
from erpflow.operators.ranking import first_per_key

ACTIVE = "A"
ENGLISH = "E"

# Rule-field parameter types: source field and target info object.
PARAM_FIELD = "0"
PARAM_INFOOBJECT = "1"

# Target types a data transfer may load into: InfoCube and DataStore object.
LOADABLE_TARGET_TYPES = ["CUBE", "ODSO"]


def active(df: DataFrame, version: str = ACTIVE) -> DataFrame:
    return df.filter(F.col("objvers") == version)


def load_packages(packages: DataFrame, source: str) -> DataFrame:
    """Active load packages (``logdpid, oltpsource``) of one data source."""
    return active(packages).filter(F.col("oltpsource") == source).select("logdpid", "oltpsource")


def transfer_processes(
    transfers: DataFrame,
    patterns: Sequence[str],
    names: Sequence[str] = (),
    target_types: Sequence[str] = LOADABLE_TARGET_TYPES,
) -> DataFrame:
    """Active data transfers whose source matches a LIKE pattern or a name and whose
    target type is one of ``target_types``."""
    src = F.col("src")
    return (
        active(transfers)
        .filter((like_any(src, patterns) | src.isin(list(names))) & F.col("tgttlogo").isin(list(target_types)))
        .select("dtp", "src", "srctp", "tgt", "tgttlogo")
    )


def _active_edges(transformations: DataFrame) -> DataFrame:
    return active(transformations).select("tranid", "sourcename", "targetname", "sourcetype", "targettype").distinct()


def lineage_hops(transformations: DataFrame, pattern: str, hops: int = 3) -> DataFrame:
    """Active edges exactly 1 .. ``hops`` hops downstream of sources matching ``pattern``.

    Hop 1 edges leave a matching source; hop n + 1 edges leave a target of a
    hop-n edge (names compared exactly, types ignored). An edge reachable at
    several hops appears once per hop. Each hop is a semi join on the previous
    hop's distinct target names.
    """
    edges = _active_edges(transformations)
    level = edges.filter(like_pattern("sourcename", pattern))
    out = level.withColumn("hop", F.lit(1))
    for h in range(2, hops + 1):
        targets = level.select(F.col("targetname").alias("sourcename")).distinct()
        level = edges.join(targets, "sourcename", "left_semi")
        out = out.unionByName(level.withColumn("hop", F.lit(h)))
    return out.select("hop", "tranid", "sourcename", "targetname", "sourcetype", "targettype")


def downstream_lineage(transformations: DataFrame, patterns: Sequence[str]) -> DataFrame:
    """Everything downstream of many seeds at any depth, with the smallest hop per (seed, edge).

    Seeds are the distinct source names of active edges matching any pattern.
    """
    edges = _active_edges(transformations).select(
        F.col("tranid").alias("edge_id"), F.col("sourcename").alias("src"), F.col("targetname").alias("dst")
    )
    seeds = (
        edges.filter(like_any("src", patterns)).select(F.col("src").alias("seed"), F.col("src").alias("node")).distinct()
    )
    reached = reachable_edges(edges, seeds)
    return reached.select(
        "seed",
        F.col("edge_id").alias("tranid"),
        F.col("src").alias("sourcename"),
        F.col("dst").alias("targetname"),
        F.col("hop").cast("int").alias("hop"),
    )


def lineage_cycles(transformations: DataFrame) -> DataFrame:
    """Active edges that lie on a directed cycle (``tranid, sourcename, targetname``)."""
    edges = _active_edges(transformations).select(
        F.col("tranid").alias("edge_id"), F.col("sourcename").alias("src"), F.col("targetname").alias("dst")
    )
    return edges_on_cycles(edges).select(
        F.col("edge_id").alias("tranid"), F.col("src").alias("sourcename"), F.col("dst").alias("targetname")
    )


class AmbiguousLookup(ValueError):
    """A lookup that must give at most one value found several."""


def _single_value(df: DataFrame, column: str, what: str):
    rows = df.select(column).limit(2).collect()
    if len(rows) > 1:
        raise AmbiguousLookup(f"more than one {what} found")
    return rows[0][0] if rows else None


def resolve_transformation(transformations: DataFrame, pattern: str) -> tuple[str | None, str | None]:
    """(infosource, transformation) connected to a source given by LIKE pattern.

    The infosource is the target of the active edge whose source matches; the
    transformation is the active edge whose source matches and whose target
    matches the infosource read as a LIKE pattern. Each is NULL when nothing
    matches; several matches raise :class:`AmbiguousLookup`. Only two rows per
    lookup ever reach the driver.
    """
    edges = active(transformations).filter(like_pattern("sourcename", pattern))
    infosource = _single_value(edges, "targetname", "infosource")
    if infosource is None:
        return None, None
    tran = edges.filter(like_pattern("targetname", infosource))
    return infosource, _single_value(tran, "tranid", "transformation")


def matching_names(rows: DataFrame, column: str, patterns: DataFrame) -> DataFrame:
    """The rows whose ``column`` fits a LIKE pattern of ``patterns`` (``pattern``), once for each pattern it fits.

    Patterns have no escape character and may be many: they are looked up by
    their fixed beginning, which a name must share, and only then compared whole.
    Repeated patterns count once.
    """
    wanted = patterns.filter("pattern IS NOT NULL").select("pattern").distinct()
    wanted = wanted.withColumn("__start", F.regexp_extract("pattern", "^[^_%]*", 0))
    starts = F.transform(F.sequence(F.lit(0), F.length(column)), lambda n: F.col(column).substr(F.lit(1), n))
    by_start = rows.filter(F.col(column).isNotNull()).withColumn("__start", F.explode(starts))
    literal = F.replace(F.col("pattern"), F.lit("\\"), F.lit("\\\\"))
    fits = F.call_function("like", F.col(column), literal)
    return by_start.join(wanted, "__start").filter(fits).drop("__start")


def source_map(transformations: DataFrame, patterns: DataFrame) -> DataFrame:
    """For each source pattern all active rows it fits: ``pattern, sourcename, infosource, transformation``.

    The infosource is what the source feeds, and the transformation lies between them. A pattern
    that fits nothing has one row of NULLs.
    """
    found = matching_names(active(transformations), "sourcename", patterns)
    found = found.select("pattern", "sourcename", F.col("targetname").alias("infosource"), F.col("tranid").alias("transformation"))
    return patterns.filter("pattern IS NOT NULL").select("pattern").distinct().join(found, "pattern", "left")


def migration_waves(transformations: DataFrame) -> DataFrame:
    """``object_name, wave, group_size``: when each object of the active data flows can move, by :func:`graph.waves`."""
    edges = active(transformations).select(F.col("sourcename").alias("src"), F.col("targetname").alias("dst"))
    return waves(edges).withColumnRenamed("node", "object_name")


def resolve_transformations(transformations: DataFrame, patterns: Sequence[str]) -> DataFrame:
    """:func:`resolve_transformation` for many source patterns in one job.

    One row per pattern: ``pattern, infosource, transformation`` (NULL when
    nothing matches). Raises :class:`AmbiguousLookup` naming the patterns for
    which either lookup finds several rows; only those pattern names (a list
    as long as ``patterns`` at most) reach the driver. The infosource is used
    as a LIKE pattern on target names, with ``\\`` as LIKE's escape character.
    """
    asked = transformations.sparkSession.createDataFrame([(p,) for p in patterns], "pattern string")
    matched = matching_names(active(transformations).select("tranid", "sourcename", "targetname"), "sourcename", asked)
    info = matched.groupBy("pattern").agg(
        F.count(F.lit(1)).alias("__n_info"), F.min("targetname").alias("infosource")
    )
    tran = (
        matched.join(info.select("pattern", "infosource"), "pattern")
        .filter(F.expr("targetname LIKE infosource"))
        .groupBy("pattern")
        .agg(F.count(F.lit(1)).alias("__n_tran"), F.min("tranid").alias("transformation"))
    )
    resolved = asked.join(info, "pattern", "left").join(tran, "pattern", "left")
    bad = [r.pattern for r in resolved.filter((F.col("__n_info") > 1) | (F.col("__n_tran") > 1)).select("pattern").collect()]
    if bad:
        raise AmbiguousLookup(f"more than one infosource or transformation for {sorted(bad)}")
    return resolved.select("pattern", "infosource", "transformation")


def transformation_rules(fields: DataFrame, tranids: DataFrame) -> DataFrame:
    """Distinct active (rule, field, info object) per transformation.

    ``fields``: rule fields ``tranid, ruleid, paramtype, paramnm, objvers``;
    ``tranids``: the transformations asked for (column ``tranid``). Type '0'
    fills ``fieldname``, type '1' ``infoobject``; other types give a row with
    both NULL. Fields and info objects land on separate rows.
    """
    kind = F.col("paramtype")
    return (
        active(fields)
        .join(tranids.select("tranid").distinct(), "tranid", "left_semi")
        .select(
            "tranid",
            "ruleid",
            F.when(kind == PARAM_FIELD, F.col("paramnm")).alias("fieldname"),
            F.when(kind == PARAM_INFOOBJECT, F.col("paramnm")).alias("infoobject"),
        )
        .distinct()
    )


def _mapping_text(field: Column, infoobject: Column) -> Column:
    """``field AS object,`` in lower case, without the object's first character."""
    return F.concat(F.lower(field), F.lit(" AS "), F.lower(F.substring(infoobject, 2, 1 << 30)), F.lit(","))


def field_mappings(fields: DataFrame, tranids: DataFrame, scoped: bool = False) -> DataFrame:
    """Source fields paired with target info objects by rule, rendered as ``field AS object,``.

    By default the field side keeps the original operator precedence:
    ``(active AND transformation AND type IS NULL) OR type = '0'``, and the
    pairing uses the rule id alone, so fields of other transformations and
    versions with the same rule id pair too. ``scoped=True`` keeps only active
    type-'0' fields of the asked transformation and pairs on (transformation,
    rule). Result: ``tranid, ruleid, field, infoobject, mapping``.
    """
    asked = tranids.select("tranid").distinct()
    info = (
        active(fields)
        .filter(F.col("paramtype") == PARAM_INFOOBJECT)
        .join(asked, "tranid", "left_semi")
        .select("tranid", "ruleid", F.col("paramnm").alias("infoobject"))
    )
    if scoped:
        src = (
            active(fields)
            .filter(F.col("paramtype") == PARAM_FIELD)
            .select("tranid", "ruleid", F.col("paramnm").alias("field"))
        )
        paired = info.join(src, ["tranid", "ruleid"])
    else:
        in_scope = fields.join(asked.withColumn("__asked", F.lit(True)), "tranid", "left")
        cond = (
            (F.col("objvers") == ACTIVE) & F.col("__asked").isNotNull() & F.col("paramtype").isNull()
        ) | (F.col("paramtype") == PARAM_FIELD)
        src = in_scope.filter(cond).select("ruleid", F.col("paramnm").alias("field"))
        paired = info.join(src, "ruleid")
    return paired.select(
        "tranid", "ruleid", "field", "infoobject", _mapping_text(F.col("field"), F.col("infoobject")).alias("mapping")
    )


def apply_field_mappings(df: DataFrame, mappings: Sequence[tuple[str, str]]) -> DataFrame:
    """Rename columns from source field names to target info-object names.

    ``mappings`` are (field, info object) pairs, for example collected from the
    scoped :func:`field_mappings` of one transformation (a bounded list: one
    pair per rule). Field names match columns case-insensitively; the new name
    is the lower-case info object without its first character. Unmapped
    columns keep their names; a field mapped twice takes its first mapping.
    """
    target: dict[str, str] = {}
    for field, obj in mappings:
        if field is None or obj is None:
            continue
        target.setdefault(field.lower(), obj[1:].lower())
    return df.select(*[F.col(c).alias(target.get(c.lower(), c)) for c in df.columns])


def chain_run(runs: DataFrame, pick: str = "earliest_day") -> DataFrame:
    """One logged run per process chain (``chain_id, log_id, datum, zeit``).

    ``pick="earliest_day"`` takes the last run of the earliest day (day
    ascending, time descending); ``pick="latest"`` the newest run. Remaining
    ties take the smallest log id.
    """
    if pick == "earliest_day":
        order = [F.col("datum").asc_nulls_last(), F.col("zeit").desc_nulls_last(), F.col("log_id")]
    elif pick == "latest":
        order = [F.col("datum").desc_nulls_last(), F.col("zeit").desc_nulls_last(), F.col("log_id")]
    else:
        raise ValueError(f"pick must be 'earliest_day' or 'latest', not {pick!r}")
    return first_per_key(runs, ["chain_id"], order).select("chain_id", "log_id", "datum", "zeit")


def chain_steps(step_log: DataFrame, runs: DataFrame) -> DataFrame:
    """The steps of each chosen run as an array in start-time order (``chain_id, log_id, steps``).

    A run has as many steps as its chain defines, so each collected array is
    bounded by the chain's size.
    """
    logged = step_log.join(runs.select("chain_id", "log_id"), "log_id")
    return logged.groupBy("chain_id", "log_id").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("starttimestamp", "variante"))),
            lambda s: s["variante"],
        ).alias("steps")
    )


def chain_step_details(
    chains: DataFrame,
    steps: DataFrame,
    package_texts: DataFrame,
    transfer_texts: DataFrame,
    language: str = ENGLISH,
) -> DataFrame:
    """Active chain steps that ran, with process type and text, in run order.

    ``chains``: ``chain_id, variante, type, objvers``; ``steps``: output of
    :func:`chain_steps`. The text is the load package's text in ``language``,
    else the transfer's. ``position`` is the step's first place in the run; a
    run without steps gives no rows.
    """
    ran = (
        steps.select("chain_id", F.posexplode("steps").alias("pos", "variante"))
        .groupBy("chain_id", "variante")
        .agg((F.min("pos") + 1).alias("position"))
    )
    pkg = package_texts.filter(F.col("langu") == language).select(
        F.col("logdpid").alias("variante"), "objvers", F.col("text").alias("__pkg_text")
    )
    dtp = transfer_texts.filter(F.col("langu") == language).select(
        F.col("dtp").alias("variante"), "objvers", F.col("txtlg").alias("__dtp_text")
    )
    return (
        active(chains)
        .join(ran, ["chain_id", "variante"])
        .join(pkg, ["variante", "objvers"], "left")
        .join(dtp, ["variante", "objvers"], "left")
        .select(
            "chain_id",
            "position",
            "variante",
            "type",
            F.coalesce(F.col("__pkg_text"), F.col("__dtp_text")).alias("text"),
        )
    )


# Relationship types of the object graph: id, description, category.
RELATIONSHIP_TYPES = [
    ("TRAN", "Transformation maps the source object into the target object", "data-flow"),
    ("DTP", "Data transfer process loads the source object into the target object", "data-load"),
    ("LOAD", "Load package extracts the data source into the warehouse", "extraction"),
]


def flow_objects(transformations: DataFrame) -> DataFrame:
    """The sources and targets of active transformations, once each: ``Object_ID, Object_Type, Object_Description``."""
    act = active(transformations)
    ends = act.select(F.col("sourcename").alias("Object_ID"), F.col("sourcetype").alias("Object_Type")).unionByName(
        act.select(F.col("targetname").alias("Object_ID"), F.col("targettype").alias("Object_Type"))
    )
    named = ends.filter(F.col("Object_ID").isNotNull()).groupBy("Object_ID").agg(F.min("Object_Type").alias("Object_Type"))
    return named.withColumn("Object_Description", F.concat_ws(" ", "Object_Type", "Object_ID"))


def relationship_kinds(transformations: DataFrame) -> DataFrame:
    """One kind of relationship per pair of object types that active transformations connect, with its count."""
    kinds = active(transformations).groupBy("sourcetype", "targettype").agg(F.count("*").alias("Relationships"))
    source, target = F.coalesce("sourcetype", F.lit("?")), F.coalesce("targettype", F.lit("?"))
    return kinds.select(
        F.concat_ws("-", source, target).alias("Relationship_ID"),
        F.concat(F.lit("Transformation maps "), source, F.lit(" into "), target).alias("Relationship_Description"),
        F.lit("data-flow").alias("Relation_Type"),
        "Relationships",
    )


def object_graph(
    transformations: DataFrame, transfers: DataFrame, packages: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Object master, relationship types and relationships from warehouse metadata.

    Objects are the active transformation ends (with their types), active
    transfers and active load packages. Relationships come from every version,
    so rows pointing at objects that are no longer active are kept for
    :func:`orphan_relationships` to find.
    """
    spark = transformations.sparkSession
    act = active(transformations)
    objects = (
        act.select(F.col("sourcename").alias("Object_ID"), F.col("sourcetype").alias("Object_Type"))
        .unionByName(act.select(F.col("targetname").alias("Object_ID"), F.col("targettype").alias("Object_Type")))
        .unionByName(active(transfers).select(F.col("dtp").alias("Object_ID"), F.lit("DTPA").alias("Object_Type")))
        .unionByName(active(packages).select(F.col("logdpid").alias("Object_ID"), F.lit("ISIP").alias("Object_Type")))
        .groupBy("Object_ID")
        .agg(F.min("Object_Type").alias("Object_Type"))
        .select(
            "Object_ID",
            "Object_Type",
            F.concat(F.col("Object_Type"), F.lit(" "), F.col("Object_ID")).alias("Object_Description"),
        )
    )
    types = spark.createDataFrame(
        RELATIONSHIP_TYPES, "Relationship_ID string, Relationship_Description string, Relation_Type string"
    )
    rels = (
        transformations.select(
            F.col("sourcename").alias("Source_Object_ID"),
            F.lit("TRAN").alias("Relationship_ID"),
            F.col("targetname").alias("Target_Object_ID"),
        )
        .unionByName(
            transfers.select(
                F.col("src").alias("Source_Object_ID"),
                F.lit("DTP").alias("Relationship_ID"),
                F.col("tgt").alias("Target_Object_ID"),
            )
        )
        .unionByName(
            packages.select(
                F.col("oltpsource").alias("Source_Object_ID"),
                F.lit("LOAD").alias("Relationship_ID"),
                F.col("logdpid").alias("Target_Object_ID"),
            )
        )
        .distinct()
    )
    return objects, types, rels


def orphan_relationships(relationships: DataFrame, objects: DataFrame, types: DataFrame) -> DataFrame:
    """Relationship rows whose source object, relationship id or target object is not declared.

    Adds three flags saying which reference is broken; rows with all three
    references in place are left out. Each check is a left join against the
    distinct declared ids.
    """
    obj = objects.select("Object_ID").distinct()
    src = obj.select(F.col("Object_ID").alias("Source_Object_ID"), F.lit(True).alias("__src_ok"))
    tgt = obj.select(F.col("Object_ID").alias("Target_Object_ID"), F.lit(True).alias("__tgt_ok"))
    rel = types.select("Relationship_ID").distinct().withColumn("__rel_ok", F.lit(True))
    checked = (
        relationships.join(src, "Source_Object_ID", "left")
        .join(rel, "Relationship_ID", "left")
        .join(tgt, "Target_Object_ID", "left")
        .select(
            "Source_Object_ID",
            "Relationship_ID",
            "Target_Object_ID",
            F.col("__src_ok").isNull().alias("missing_source"),
            F.col("__rel_ok").isNull().alias("missing_relationship"),
            F.col("__tgt_ok").isNull().alias("missing_target"),
        )
    )
    return checked.filter(F.col("missing_source") | F.col("missing_relationship") | F.col("missing_target"))
