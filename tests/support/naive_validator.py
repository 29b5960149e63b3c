"""Reference request validator that checks one message at a time against a template of patterns and predicates."""

import json
import re
from decimal import Decimal

from tests.support.data import frozen
from tests.support.messages import lookup

UNREADABLE = object()
SECRET_NAME_PATTERN = (
    "(?i)password|passwd|secret|token|authorization|private[_-]?key|certificate|credential|cookie"
    "|graph[_-]?(url|body|query|scope)|shell|command"
)
SECRET_VALUE_PATTERN = r"(?i:^Bearer\s|-----BEGIN [A-Z ]*PRIVATE KEY-----)|(?a:^[\w-]{20,}\.[\w-]{20,}\.[\w-]{20,}$)"
JSON_TYPES = {str: "string", bool: "boolean", int: "integer", list: "array"}


def read(text):
    def reject_duplicate_keys(pairs):
        assert len(dict(pairs)) == len(pairs)
        return dict(pairs)

    try:
        return json.loads(
            text,
            object_pairs_hook=reject_duplicate_keys,
            parse_constant=int,
            parse_float=Decimal,
        )
    except (AssertionError, TypeError, ValueError):
        return UNREADABLE


def findings(value, path="$"):
    if isinstance(value, str) and (
        len(value) > 4096 or re.search(SECRET_VALUE_PATTERN, value)
    ):
        return {(path, "oversized" if len(value) > 4096 else "value")}
    children = (
        {f"{path}[{index}]": item for index, item in enumerate(value)}
        if isinstance(value, list)
        else {}
    )
    fields = value if isinstance(value, dict) else {}
    children |= {f"{path}.{key}": item for key, item in fields.items()}
    name_findings = {
        (f"{path}.{key}", "name")
        for key in fields
        if re.search(SECRET_NAME_PATTERN, key)
    }
    return name_findings.union(
        *(findings(item, child_path) for child_path, item in children.items())
    )


def definition_for(request, registry):
    operation = lookup(request, "operation")
    return registry["operations"].get(operation) if isinstance(operation, str) else None


def find_violated_rules(value, spec):
    if spec is None or JSON_TYPES.get(type(value)) != spec["type"]:
        return ["type" if spec else "unknown"]
    text, items = (
        value if isinstance(value, value_type) else None for value_type in (str, list)
    )
    violated_by_rule = {
        "const": spec.get("const", value) != value,
        "length": len(text or "") > spec.get("maxLength", 512),
        "pattern": text is not None
        and not re.fullmatch(spec.get("pattern", "(?s).*"), text),
        "max_items": len(items or []) > spec.get("maxItems", 64),
        "item_type": {type(item) for item in items or []} - {str},
    }
    return [rule for rule, is_violated in violated_by_rule.items() if is_violated]


def violations(request, definition):
    sections = {"intended_state": definition["intended_state_schema"]}
    sections |= (
        {"parameters": definition["parameter_schema"]}
        if "parameters" in request
        else {}
    )
    for section, schema in sections.items():
        section_data = request.get(section)
        if isinstance(section_data, dict):
            yield from (
                (section, field, "required")
                for field in set(schema["required"]) - section_data.keys()
            )
            for field, value in section_data.items():
                yield from (
                    (section, field, rule)
                    for rule in find_violated_rules(
                        value, schema["properties"].get(field)
                    )
                )
        else:
            yield section, "", "not_object"


def matches_template(value, template):
    if isinstance(template, dict):
        same_keys = isinstance(value, dict) and value.keys() == template.keys()
        return same_keys and all(
            matches_template(value[key], subtemplate)
            for key, subtemplate in template.items()
        )
    return (
        template(value)
        if callable(template)
        else isinstance(value, str) and re.fullmatch(template, value, re.S)
    )


def template_for(request, definition):
    def is_valid_guid(value):
        digits = (
            re.sub("urn:|uuid:", "", value).strip("{}").replace("-", "")
            if isinstance(value, str)
            else ""
        )
        return matches_template(digits, "[0-9a-fA-F]{32}") and digits.strip("0")

    def accept_any(value):
        return True

    id_pattern, safe_text = (
        "[A-Za-z0-9][A-Za-z0-9._:-]{0,127}",
        "[A-Za-z0-9][A-Za-z0-9 ._:@/#-]{0,255}",
    )
    digest = "[a-f0-9]{64}"
    version = r"1\.0"
    assertion_template = {"assertion": ".{32,8192}"}
    base = dict(
        schema_version=version,
        operation_schema_version=version,
        request_id=id_pattern,
        correlation_id=id_pattern,
    )
    base |= dict(
        mode=accept_any,
        operation=accept_any,
        intended_state=accept_any,
        cmdb_tenant_id=is_valid_guid,
        tenant_assertion=assertion_template,
    )
    base["ticket"] = dict(
        table="incident|sc_req_item",
        sys_id="[0-9a-fA-F]{32}",
        number=safe_text,
        state_version=safe_text,
    )
    base["customer"] = dict(
        id=safe_text,
        name=safe_text,
        cmdb_record_id=safe_text,
        automation_enabled=lambda value: value is True,
    )
    base["target"] = dict(
        object_type=definition["target_type"],
        identifier_type="object_id|user_principal_name|immutable_create_key",
        identifier=safe_text,
        resolved_object_id=(
            is_valid_guid
            if definition["target_lifecycle"] == "existing"
            else lambda value: value is None
        ),
    )
    planning = base | dict(
        parameters=accept_any, risk="|".join(definition["supplied_risk_levels"])
    )
    binding = planning | dict(attempt_id=id_pattern, claim=assertion_template)
    binding["plan"] = dict(
        work_note_id=safe_text, fingerprint=digest, operation_schema_version=version
    )
    binding["approval"] = dict(
        activity_id=safe_text, approver_id=safe_text, approval_policy_version=safe_text
    ) | dict(
        approver_source="servicenow",
        approved_at=".{0,64}",
        plan_fingerprint=lambda value: value == lookup(request, "plan.fingerprint"),
    )
    execute = binding | {
        "execution_binding": dict(request_id=id_pattern, fingerprint=digest)
        | assertion_template
    }
    outcome = dict(
        attempt_id=id_pattern,
        claim_id=safe_text,
        state_version=safe_text,
        write_attempted="no|yes|unknown",
    )
    templates = dict(
        planning=planning,
        execution_binding=binding,
        execute=execute,
        execute_explicit=execute,
    )
    templates["verify_only"] = (
        base | outcome | ({"parameters": accept_any} if "parameters" in request else {})
    )
    templates["verify_explicit"] = (
        execute | outcome | {"execution_tenant_assertion": assertion_template}
    )
    return templates.get(str(request.get("mode")), {})


def verdict(payload, registry):
    request = read(payload)
    if isinstance(request, dict) and 2 <= len(payload) <= 32768:
        definition = definition_for(request, registry)
        if not definition and matches_template(
            request.get("operation"), "[a-z][a-z0-9_]{0,63}"
        ):
            return "UNSUPPORTED_OPERATION"
        well_formed = definition and matches_template(
            request, template_for(request, definition)
        )
        if (
            well_formed
            and not findings(request)
            and not any(violations(request, definition))
        ):
            return (
                "GENERIC_EXECUTE_NOT_PRODUCTION_PATH"
                if request["mode"] == "execute"
                else "VALID"
            )
    return "INVALID_EXECUTION_ENVELOPE"


def to_comparison_key(value, sort_lists=False):
    """Return a hashable key for a JSON value. `1` and `1.0` compare equal, but `true` and `1` do not."""
    if isinstance(value, dict):
        return "object", frozen(
            {key: to_comparison_key(item, sort_lists) for key, item in value.items()}
        )
    if isinstance(value, list):
        items = [to_comparison_key(item, sort_lists) for item in value]
        return "array", tuple(sorted(items) if sort_lists else items)
    return isinstance(value, bool), value
