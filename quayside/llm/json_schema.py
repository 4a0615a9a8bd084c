"""Canonicalize JSON and validate it against JSON Schema using built-in column expressions.

The keywords in ``_KEYWORDS_BY_TYPE`` are validated at any depth, following draft 2020-12.
Patterns are Java regular expressions, and ``$ref`` is a JSON pointer into the same schema. Any
other non-annotation keyword is reported as ``unchecked_keyword``, as is any keyword with an
unusable argument, so a partially validated value is never reported as valid.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_size,
    arrays_overlap,
    coalesce,
    concat,
    concat_ws,
    create_map,
    exists,
    flatten,
    format_string,
    get,
    length,
    lit,
    map_entries,
    map_filter,
    map_keys,
    regexp_count,
    regexp_extract_all,
    regexp_like,
    replace,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    to_json,
    transform,
    try_element_at,
    try_mod,
    try_parse_json,
    try_reflect,
    try_url_decode,
    try_variant_get,
    when,
    zeroifnull,
)

from quayside.llm.expressions import let, names_where

_TYPE_BY_FIRST_CHARACTER = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}
_OBJECT = "map<string, variant>"
_ARRAY = "array<variant>"

# Supported keywords, grouped by argument type.
_KEYWORDS_BY_TYPE = {
    "number": """const minimum maximum exclusiveMinimum exclusiveMaximum multipleOf minLength
        maxLength minItems maxItems minContains maxContains minProperties maxProperties""",
    "string": "const type pattern $ref",
    "array": "const type enum required prefixItems allOf anyOf oneOf",
    "object": """const properties patternProperties dependentRequired dependentSchemas
        additionalProperties propertyNames items contains not if then else""",
    "boolean": """const uniqueItems
        additionalProperties propertyNames items contains not if then else""",
    "null": "const",
}
_SUPPORTED_KEYWORDS = [
    f"{name} {kind}"
    for kind, names in _KEYWORDS_BY_TYPE.items()
    for name in names.split()
]
_ANNOTATIONS = (
    """$schema $comment $anchor $defs definitions title description default examples
    deprecated readOnly writeOnly""".split()
)


def parse_canonically(text: Column) -> Column:
    """Parse JSON text into a variant, returning null if it is malformed or has duplicate keys.

    ``to_json`` serializes a variant with sorted keys, no whitespace and normalized string escapes.
    The second parse also normalizes equal numbers such as ``1e2``, ``100.0`` and ``100``.
    """
    # The parser ignores trailing content; wrapping in both an array and an object detects it.
    in_array = try_parse_json(concat(lit("["), text, lit("]")))
    in_object = try_parse_json(concat(lit('{"value":'), text, lit("}")))
    value = when(in_array.isNotNull(), try_variant_get(in_object, "$.value", "variant"))
    return try_parse_json(to_json(value))


def violations(value: Column, schema: Column) -> Column:
    """For two variants, the sorted array of what is wrong, such as ``$.stops[1].city: type``.

    It is empty if either is null. The value is walked breadth first, one level per step. Each
    alternative of a *choice*, such as ``anyOf``, is walked as a *trial*, whose findings only tell
    whether it fits. The choices are settled afterwards, from the innermost outwards.
    """
    return let(
        struct(value.alias("value"), schema.alias("schema")),
        lambda inputs: _walk(inputs["value"], inputs["schema"]),
    )


def _walk(value: Column, root: Column) -> Column:
    def visit_level(state: Column) -> Column:
        def flat_map_level(func: Callable[[Column], Column]) -> Column:
            return flatten(transform(state["level"], func))

        def build_next_state(choices: Column) -> Column:
            next_level = concat(
                flat_map_level(lambda n: _children(n, root)), flatten(choices["trials"])
            )
            return struct(
                F.filter(next_level, _is_constrained).alias("level"),
                concat(
                    state["found"], flat_map_level(lambda n: _validate_node(n, root))
                ).alias("found"),
                concat(choices, state["choices"]).alias("choices"),
            )

        return let(flat_map_level(_combinators), build_next_state)

    def iterate(
        step: Callable[[Column], Column], limit: Column, initial_state: Column
    ) -> Column:
        return aggregate(
            sequence(lit(0), zeroifnull(limit)),
            initial_state,
            lambda state, _: when(size(state["level"]) > 0, step(state)).otherwise(
                state
            ),
        )

    location_fields = "id: string, trial: string, path: string"
    node_type = f"struct<{location_fields}, value: variant, schema: variant, refs: array<string>>"
    choice_type = f"struct<{location_fields}, keyword: string, least: long, most: long, trials: array<{node_type}>>"
    root_node = _make_node(
        lit(""), lit(""), lit("$"), value, root, _empty_array("string")
    )
    initial_state = struct(
        F.filter(F.array(root_node), _is_constrained).alias("level"),
        _empty_array("struct<trial: string, text: string, unchecked: boolean>").alias(
            "found"
        ),
        _empty_array(choice_type).alias("choices"),
    )
    # The number of opening braces bounds the schema depth, but a reference can re-enter the schema
    # at each level of the value.
    schema_depth = regexp_count(to_json(root), lit(r"\{"))
    has_references = to_json(root).contains('"$ref"')
    max_restarts = when(
        has_references, 2 * regexp_count(to_json(value), lit(r"[\[{]")) + 2
    )
    final_state = iterate(
        lambda state: iterate(visit_level, schema_depth, state),
        max_restarts,
        initial_state,
    )
    return let(final_state, _collect_violations)


def _collect_violations(state: Column) -> Column:
    findings = aggregate(state["choices"], state["found"], _resolve_combinator)
    reported = F.filter(
        findings, lambda finding: (finding["trial"] == "") | finding["unchecked"]
    )
    return sort_array(array_distinct(reported["text"]))


def _resolve_combinator(found: Column, choice: Column) -> Column:
    """Add a finding if the combinator fails, unless an unchecked keyword makes it inconclusive."""

    def is_satisfied(valid_ids: Column) -> Column:
        if_valid, then_valid, else_valid = (
            array_contains(valid_ids, get(branch_ids, i)) for i in range(3)
        )
        conditional_valid = when(if_valid, then_valid).otherwise(else_valid)
        count_in_range = size(valid_ids).between(choice["least"], choice["most"])
        return when(choice["keyword"] == "if", conditional_valid).otherwise(
            count_in_range
        )

    branch_ids = choice["trials"]["id"]
    has_unchecked = exists(
        found, lambda f: f["unchecked"] & f["trial"].startswith(choice["id"])
    )
    skip_finding = (
        let(array_except(branch_ids, found["trial"]), is_satisfied) | has_unchecked
    )
    finding = _make_finding(choice, concat(lit(": "), choice["keyword"]))
    return when(skip_finding, found).otherwise(concat(found, F.array(finding)))


def _make_node(*fields: Column) -> Column:
    """Build a node holding a value, its schema and the ``refs`` already followed for that value."""
    names = ("id", "trial", "path", "value", "schema", "refs")
    return struct(
        *(field.alias(name) for field, name in zip(fields, names, strict=True))
    )


def _with_schema(node: Column, schema: Column) -> Column:
    return _make_node(
        node["id"], node["trial"], node["path"], node["value"], schema, node["refs"]
    )


def _child_node(node: Column, segment: Column, value: Column, schema: Column) -> Column:
    path = concat(node["path"], segment)
    return _make_node(
        node["id"], node["trial"], path, value, schema, _empty_array("string")
    )


def _make_finding(location: Column, message: Column, unchecked: bool = False) -> Column:
    return struct(
        location["trial"].alias("trial"),
        concat(location["path"], message).alias("text"),
        lit(unchecked).alias("unchecked"),
    )


def _is_constrained(node: Column) -> Column:
    return node["value"].isNotNull() & node["schema"].isNotNull()


def _get_keyword(node: Column, name: str, data_type: str = "variant") -> Column:
    return try_variant_get(node["schema"], f"$.{name}", data_type)


def _get_numeric_keyword(node: Column, name: str) -> Column:
    """Return a keyword's argument only if numeric. A plain cast would coerce ``true`` to 1."""
    return when(
        _type_of(_get_keyword(node, name)) == "number",
        _get_keyword(node, name, "double"),
    )


def _value_as(node: Column, data_type: str) -> Column:
    return try_variant_get(node["value"], "$", data_type)


def _type_of(value: Column) -> Column:
    types = create_map(
        *(lit(x) for entry in _TYPE_BY_FIRST_CHARACTER.items() for x in entry)
    )
    return coalesce(
        try_element_at(types, substring(to_json(value), 1, 1)), lit("number")
    )


def _empty_array(element_type: str) -> Column:
    return F.array().cast(f"array<{element_type}>")


def _concat_non_null(*arrays: Column) -> Column:
    """Concatenate arrays, skipping any that are null."""
    return flatten(F.filter(F.array(*arrays), lambda array: array.isNotNull()))


def _matches(text: Column, pattern: Column) -> Column:
    """Return whether the pattern matches anywhere in the text, or null if it does not compile."""
    compiled = try_reflect(lit("java.util.regex.Pattern"), lit("compile"), pattern)
    return when(pattern.isNotNull() & compiled.isNotNull(), regexp_like(text, pattern))


def _resolve_ref(node: Column, root: Column) -> Column:
    """Resolve a node's ``$ref`` to a schema, or null if it is absent, unresolvable or circular."""

    def resolve_segment(parent: Column, segment: Column) -> Column:
        key = replace(replace(segment, lit("~1"), lit("/")), lit("~0"), lit("~"))
        return coalesce(
            try_element_at(try_variant_get(parent, "$", _OBJECT), key),
            get(try_variant_get(parent, "$", _ARRAY), segment.try_cast("int")),
        )

    def schema_or_null(target: Column) -> Column:
        return when(_type_of(target).isin("object", "boolean"), target)

    ref = _get_keyword(node, "$ref", "string")
    pointer = try_url_decode(replace(ref, lit("+"), lit("%2B")))
    target = aggregate(
        regexp_extract_all(pointer, lit("/([^/]*)")),
        root,
        resolve_segment,
        schema_or_null,
    )
    return when(ref.rlike("^#($|/)") & ~array_contains(node["refs"], ref), target)


def _children(node: Column, root: Column) -> Column:
    """Return child nodes for a value's properties, array items and in-place subschemas."""

    def make_property_nodes(entry: Column) -> Column:
        def with_schemas(matched_schemas: Column) -> Column:
            schemas = when(size(matched_schemas) > 0, matched_schemas).otherwise(
                additional
            )
            return transform(
                schemas,
                lambda schema: _child_node(node, segment, entry["value"], schema),
            )

        segment = concat(lit("."), entry["key"])
        declared = try_element_at(
            _get_keyword(node, "properties", _OBJECT), entry["key"]
        )
        patterns = map_entries(_get_keyword(node, "patternProperties", _OBJECT))
        matching = F.filter(
            patterns, lambda pattern: _matches(entry["key"], pattern["key"])
        )
        additional = F.array(_get_keyword(node, "additionalProperties"))
        return let(
            array_compact(_concat_non_null(F.array(declared), matching["value"])),
            with_schemas,
        )

    def make_item_node(value: Column, i: Column) -> Column:
        declared = get(_get_keyword(node, "prefixItems", _ARRAY), i)
        schema = coalesce(declared, _get_keyword(node, "items"))
        return _child_node(
            node, concat(lit("["), i.cast("string"), lit("]")), value, schema
        )

    def assign_id(child: Column, i: Column) -> Column:
        return child.withField("id", concat_ws("/", node["id"], i.cast("string")))

    refs = concat(node["refs"], F.array(_get_keyword(node, "$ref", "string")))
    dependent = _active_dependencies(node, "dependentSchemas", "variant")
    subschemas = _concat_non_null(_get_keyword(node, "allOf", _ARRAY), dependent)
    children = _concat_non_null(
        flatten(transform(map_entries(_value_as(node, _OBJECT)), make_property_nodes)),
        transform(_value_as(node, _ARRAY), make_item_node),
        transform(subschemas, lambda schema: _with_schema(node, schema)),
        F.array(_with_schema(node, _resolve_ref(node, root)).withField("refs", refs)),
    )
    return transform(F.filter(children, _is_constrained), assign_id)


def _active_dependencies(node: Column, name: str, data_type: str) -> Column:
    """Return a dependency keyword's constraints for the properties present in the value."""
    dependencies = map_entries(_get_keyword(node, name, f"map<string, {data_type}>"))
    property_names = map_keys(_value_as(node, _OBJECT))
    return F.filter(
        dependencies, lambda entry: array_contains(property_names, entry["key"])
    )["value"]


def _combinators(node: Column) -> Column:
    """Return a node's combinators, each requiring ``least`` to ``most`` matching ``trials``."""

    def make_spec(
        name: str, nodes: Column, min_matches: Column | int, max_matches: Column | int
    ) -> Column:
        return struct(
            lit(name).alias("keyword"),
            lit(min_matches).cast("long").alias("least"),
            lit(max_matches).cast("long").alias("most"),
            when(_get_keyword(node, name).isNotNull(), nodes).alias("nodes"),
        )

    def with_schemas(schemas: Column) -> Column:
        return transform(schemas, lambda schema: _with_schema(node, schema))

    def make_contains_node(value: Column, i: Column) -> Column:
        return _child_node(
            node, format_string("[%d]", i), value, _get_keyword(node, "contains")
        )

    def make_combinator(spec: Column) -> Column:
        def make_branch(candidate: Column, i: Column) -> Column:
            branch_id = concat(prefix, i.cast("string"))
            return _make_node(
                branch_id,
                branch_id,
                *(candidate[name] for name in ("path", "value", "schema", "refs")),
            )

        prefix = concat_ws("/", node["id"], spec["keyword"])
        return struct(
            prefix.alias("id"),
            *(node[name].alias(name) for name in ("trial", "path")),
            *(spec[name].alias(name) for name in ("keyword", "least", "most")),
            transform(spec["nodes"], make_branch).alias("trials"),
        )

    def make_name_node(key: Column) -> Column:
        segment = concat(lit("."), key)
        return _child_node(
            node, segment, key.cast("variant"), _get_keyword(node, "propertyNames")
        )

    unbounded = lit(2**31)
    conditional = F.array(
        *(_get_keyword(node, name) for name in ("if", "then", "else"))
    )
    has_name_schema = _get_keyword(node, "propertyNames").isNotNull()
    names = when(has_name_schema, map_keys(_value_as(node, _OBJECT)))
    specs = F.array(
        make_spec(
            "anyOf", with_schemas(_get_keyword(node, "anyOf", _ARRAY)), 1, unbounded
        ),
        make_spec("oneOf", with_schemas(_get_keyword(node, "oneOf", _ARRAY)), 1, 1),
        make_spec("not", with_schemas(F.array(_get_keyword(node, "not"))), 0, 0),
        make_spec("if", with_schemas(conditional), 0, 3),
        make_spec(
            "propertyNames",
            transform(names, make_name_node),
            array_size(names),
            unbounded,
        ),
        make_spec(
            "contains",
            transform(_value_as(node, _ARRAY), make_contains_node),
            coalesce(_get_keyword(node, "minContains", "long"), lit(1)),
            coalesce(_get_keyword(node, "maxContains", "long"), unbounded),
        ),
    )
    return transform(
        F.filter(specs, lambda spec: spec["nodes"].isNotNull()), make_combinator
    )


def _validate_node(node: Column, root: Column) -> Column:
    def to_findings(names: Column, template: str, unchecked: bool = False) -> Column:
        return transform(
            names, lambda n: _make_finding(node, format_string(template, n), unchecked)
        )

    required = _concat_non_null(
        _get_keyword(node, "required", "array<string>"),
        flatten(
            array_compact(
                _active_dependencies(node, "dependentRequired", "array<string>")
            )
        ),
    )
    return _concat_non_null(
        to_findings(
            let(
                _type_of(node["value"]),
                lambda json_type: _violated_keywords(node, json_type),
            ),
            ": %s",
        ),
        to_findings(
            array_except(required, map_keys(_value_as(node, _OBJECT))), ".%s: required"
        ),
        to_findings(
            _unchecked_keywords(node, root), ": unchecked_keyword %s", unchecked=True
        ),
    )


def _violated_keywords(node: Column, json_type: Column) -> Column:
    """Return the keywords that a node's value violates directly, given its JSON type."""
    number = when(json_type == "number", _value_as(node, "double"))
    text = when(json_type == "string", _value_as(node, "string"))
    n_items = array_size(_value_as(node, _ARRAY))
    n_properties = array_size(map_keys(_value_as(node, _OBJECT)))
    actual_types = F.array(
        json_type, when(number % 1 == 0, "integer").otherwise(json_type)
    )
    allowed_types = regexp_extract_all(
        _get_keyword(node, "type", "string"), lit("[a-z]+"), 0
    )
    value_json = to_json(node["value"])
    enum_values = transform(
        _get_keyword(node, "enum", _ARRAY), lambda option: to_json(option)
    )
    distinct = array_distinct(
        transform(_value_as(node, _ARRAY), lambda item: to_json(item))
    )
    requires_unique = _get_keyword(node, "uniqueItems", "boolean")
    return names_where(
        {
            "not allowed": try_variant_get(node["schema"], "$", "boolean")
            == lit(False),
            "type": ~arrays_overlap(allowed_types, actual_types),
            "enum": ~array_contains(enum_values, value_json),
            "const": to_json(_get_keyword(node, "const", "variant")) != value_json,
            "minimum": _get_keyword(node, "minimum", "double") > number,
            "maximum": _get_keyword(node, "maximum", "double") < number,
            "exclusiveMinimum": _get_numeric_keyword(node, "exclusiveMinimum")
            >= number,
            "exclusiveMaximum": _get_numeric_keyword(node, "exclusiveMaximum")
            <= number,
            "multipleOf": (json_type == "number") & (_remainder(node) != 0),
            "minLength": _get_keyword(node, "minLength", "long") > length(text),
            "maxLength": _get_keyword(node, "maxLength", "long") < length(text),
            "pattern": ~_matches(text, _get_keyword(node, "pattern", "string")),
            "minItems": _get_keyword(node, "minItems", "long") > n_items,
            "maxItems": _get_keyword(node, "maxItems", "long") < n_items,
            "uniqueItems": when(requires_unique, array_size(distinct) < n_items),
            "minProperties": _get_keyword(node, "minProperties", "long") > n_properties,
            "maxProperties": _get_keyword(node, "maxProperties", "long") < n_properties,
        }
    )


def _remainder(node: Column) -> Column:
    """Return the value modulo ``multipleOf``, or null if either does not fit a decimal exactly."""

    def to_exact_decimal(number: Column) -> Column:
        fits_scale = to_json(number).rlike(r"^-?\d+(\.\d{1,18})?$")
        return when(fits_scale, try_variant_get(number, "$", "decimal(38, 18)"))

    return try_mod(
        to_exact_decimal(node["value"]),
        to_exact_decimal(_get_keyword(node, "multipleOf")),
    )


def _unchecked_keywords(node: Column, root: Column) -> Column:
    """Return the keywords in a node's schema that may constrain its value but are not evaluated."""

    def is_invalid_regex(pattern: Column) -> Column:
        return _matches(lit(""), pattern).isNull()

    def is_unchecked(name: Column, argument: Column) -> Column:
        patterns = map_keys(_get_keyword(node, "patternProperties", _OBJECT))
        return (
            when(name.isin(_ANNOTATIONS), False)
            # A non-root $id changes how the references within its subschema resolve.
            .when(name == "$id", to_json(node["schema"]) != to_json(root))
            .when(
                ~concat_ws(" ", name, _type_of(argument)).isin(_SUPPORTED_KEYWORDS),
                True,
            )
            .when(name == "$ref", _resolve_ref(node, root).isNull())
            .when(
                name == "pattern",
                is_invalid_regex(_get_keyword(node, "pattern", "string")),
            )
            .when(name == "patternProperties", exists(patterns, is_invalid_regex))
            .when(name == "multipleOf", is_number & _remainder(node).isNull())
            .otherwise(False)
        )

    is_number = _type_of(node["value"]) == "number"
    return map_keys(
        map_filter(try_variant_get(node["schema"], "$", _OBJECT), is_unchecked)
    )
