"""Business parameters for the audits, and parsing of the JSON settings file."""

import json
from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass, field, fields
from datetime import date
from decimal import Decimal

from tillproof.functions.money import TAX_FACTOR
from tillproof.plans.cost_consolidation import FOREIGN_ISSUERS
from tillproof.plans.cost_feeds import COST_FEEDS, START_DATE, Source
from tillproof.plans.fee_charges import FOREIGN_AMEX_ISSUER
from tillproof.plans.reconciliation import RECONCILED_FEEDS
from tillproof.plans.report_periods import Period, periods
from tillproof.plans.targets import EXCLUDED_TYPES, LOWEST_VALID_TARGET


class SettingsError(ValueError):
    """Raised when a settings file has unknown keys or invalid values."""


@dataclass(frozen=True)
class AuditSettings:
    """Settings that analysts can override without a code change. See ``docs/settings.md``."""

    since: date = START_DATE
    lowest_valid_target: Decimal = LOWEST_VALID_TARGET
    excluded_types: tuple[str, ...] = EXCLUDED_TYPES
    foreign_issuers: tuple[str, ...] = FOREIGN_ISSUERS
    tax_factor: Decimal = TAX_FACTOR
    foreign_amex_issuer: str = FOREIGN_AMEX_ISSUER
    reconciled_sources: tuple[Source, ...] = RECONCILED_FEEDS
    report_week: int | None = None
    period_rules: Mapping[str, Mapping[str, int]] = field(default_factory=dict)

    @classmethod
    def from_json(cls, text: str) -> "AuditSettings":
        """Parse settings, using defaults for omitted keys. Report all invalid keys in one error."""
        raw_settings = json.loads(text, parse_float=Decimal)
        parsed = {}
        errors = []
        if not isinstance(raw_settings, dict):
            raise SettingsError("the settings must be a JSON object")
        for name, value in raw_settings.items():
            try:
                _require(name in _PARSERS, "is not a setting")
                parsed[name] = _PARSERS[name](value)
            except ValueError as error:
                errors.append(f"{name} {error}")
        if errors:
            raise SettingsError("; ".join(errors))
        return cls(**parsed)

    def as_json(self) -> dict:
        """Serialize the settings to the JSON structure that :meth:`from_json` reads."""
        payload = {
            name: value for name, value in asdict(self).items() if value is not None
        }
        payload["reconciled_sources"] = [
            {f.name: getattr(source, f.name) for f in fields(Source)}
            for source in self.reconciled_sources
        ]
        return json.loads(
            json.dumps(payload | {"since": str(self.since)}, default=float)
        )

    def periods(self, week: int) -> list[Period]:
        """Return an evaluation week's default periods, overridden and extended by ``period_rules``."""
        rules = {period.token: period for period in periods(week)}
        for token, rule in self.period_rules.items():
            default = rules.get(token, Period(token, token, 0))
            weeks_back = week - rule.get("expected_week", week - default.weeks_back)
            weeks = rule.get("expected_count", default.weeks)
            rules[token] = default._replace(weeks=weeks, weeks_back=weeks_back)
        return list(rules.values())


def parse_source(value: object) -> Source:
    """Parse a built-in feed name, or a dict of ``Source`` fields describing a custom table."""
    feeds = {feed.source: feed for feed in COST_FEEDS}
    if not isinstance(value, dict):
        _require(
            _parse_text(value) in feeds,
            f"must name one of {', '.join(feeds)} or describe a table",
        )
        return feeds[value]
    required = {"source", "table", "time", "amount"}
    allowed = [f.name for f in fields(Source)]
    _require(
        required <= value.keys() <= set(allowed),
        f"must describe a table by {', '.join(allowed)}",
    )
    kwargs = {
        name: (_parse_count if name == "amount_unit" else _parse_text)(v)
        for name, v in value.items()
    }
    return Source(**kwargs)


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise ValueError(message)


def _parse_text(value: object) -> str:
    _require(isinstance(value, str) and value != "", f"needs text, not {value!r}")
    return value


def _parse_decimal(value: object) -> Decimal:
    _require(type(value) in (int, Decimal), f"needs a number, not {value!r}")
    _require(abs(value) < 10**9 and round(value, 6) == value, "has too many digits")
    return Decimal(value)


def _parse_factor(value: object) -> Decimal:
    _require(_parse_decimal(value) >= 1, "must be at least 1")
    return Decimal(value)


def _parse_count(value: object) -> int:
    _require(
        type(value) is int and 0 < value < 2**31,
        f"needs a positive integer, not {value!r}",
    )
    return value


def _parse_week(value: object) -> int:
    _require(_parse_count(value) <= 53, f"needs an ISO week, not {value}")
    return value


def _make_list_parser(parse_item: Callable) -> Callable[[object], tuple]:
    def parse_list(values: object) -> tuple:
        _require(isinstance(values, list), "must be a list")
        return tuple(map(parse_item, values))

    return parse_list


def _sources(values: object) -> tuple[Source, ...]:
    sources = _make_list_parser(parse_source)(values)
    names = {source.source for source in sources}
    _require(0 < len(names) == len(sources), "must list one or more sources, each once")
    return sources


def _parse_period_rules(rules: object) -> dict:
    _require(isinstance(rules, dict), "must map tokens to rules")
    parsers = {"expected_count": _parse_count, "expected_week": _parse_week}
    default_tokens = [p.token for p in periods(1)]
    for token, rule in rules.items():
        is_valid_rule = isinstance(rule, dict) and rule.keys() <= parsers.keys()
        _require(
            is_valid_rule,
            f"may give {_parse_text(token)!r} only {' and '.join(parsers)}",
        )
        _require(
            token in default_tokens or "expected_count" in rule,
            f"lacks the count for {token!r}",
        )
        for name, value in rule.items():
            parsers[name](value)
    return rules


_PARSERS = {
    "since": lambda value: date.fromisoformat(_parse_text(value)),
    "lowest_valid_target": _parse_decimal,
    "excluded_types": _make_list_parser(_parse_text),
    "foreign_issuers": _make_list_parser(_parse_text),
    "tax_factor": _parse_factor,
    "foreign_amex_issuer": _parse_text,
    "reconciled_sources": _sources,
    "report_week": _parse_week,
    "period_rules": _parse_period_rules,
}
