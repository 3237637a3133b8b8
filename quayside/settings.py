"""Deserialize JSON settings into validated dataclasses."""

import dataclasses
import os
import re
import types
import typing
from collections.abc import Callable

from quayside.errors import ConfigError

_ENV_PLACEHOLDER = re.compile(r"\{\{\s*env\.(\w+)\s*\}\}")


def deep_merge(base: dict, overrides: dict) -> dict:
    """Recursively merge ``overrides`` into a copy of ``base``, preserving keys that are not overridden."""
    result = dict(base)
    for key, value in overrides.items():
        both_dicts = isinstance(value, dict) and isinstance(base.get(key), dict)
        result[key] = deep_merge(base[key], value) if both_dicts else value
    return result


def map_strings(setting, transform: Callable[[str], str]):
    """Recursively apply ``transform`` to every string value in nested settings."""
    if isinstance(setting, dict):
        return {key: map_strings(value, transform) for key, value in setting.items()}
    if isinstance(setting, list):
        return [map_strings(value, transform) for value in setting]
    return transform(setting) if isinstance(setting, str) else setting


def fill_environment(text: str) -> str:
    """Replace each ``{{ env.NAME }}`` with its environment variable, so one config works across deployments."""
    if missing_vars := set(_ENV_PLACEHOLDER.findall(text)) - os.environ.keys():
        raise ConfigError(
            f"environment variables are not set: {', '.join(sorted(missing_vars))}"
        )
    return _ENV_PLACEHOLDER.sub(lambda match: os.environ[match[1]], text)


def from_settings(target_type: type, value: object, key_path: str):
    """Deserialize ``value`` as ``target_type``, raising ``ConfigError`` for unknown, missing or mistyped settings.

    Error messages include the setting's key path but never its value, which may be a secret.
    """
    origin = typing.get_origin(target_type)
    type_args = typing.get_args(target_type)
    if origin is types.UnionType:
        return None if value is None else from_settings(type_args[0], value, key_path)
    if origin is tuple and isinstance(value, list):
        return tuple(
            from_settings(type_args[0], item, f"{key_path}[{index}]")
            for index, item in enumerate(value)
        )
    if origin is dict and isinstance(value, dict):
        return {
            key: from_settings(type_args[1], item, f"{key_path}.{key}")
            for key, item in value.items()
        }
    if dataclasses.is_dataclass(target_type) and isinstance(value, dict):
        return _build_dataclass(target_type, value, key_path)
    if type(value) is target_type or (target_type is float and type(value) is int):
        return value
    expected = (
        "an object"
        if dataclasses.is_dataclass(target_type)
        else {tuple: "a list", dict: "an object"}.get(origin)
    )
    raise ConfigError(
        f"{key_path} must be {expected or target_type.__name__}, not {type(value).__name__}"
    )


def _build_dataclass(target_type: type, settings: dict, key_path: str):
    fields = {field.name: field for field in dataclasses.fields(target_type)}
    required = {
        name
        for name, field in fields.items()
        if field.default is field.default_factory is dataclasses.MISSING
    }
    if unknown := settings.keys() - fields.keys():
        raise ConfigError(
            f"{key_path} has unknown settings: {', '.join(sorted(unknown))}"
        )
    if missing := required - settings.keys():
        raise ConfigError(f"{key_path} lacks settings: {', '.join(sorted(missing))}")
    values = {
        name: from_settings(fields[name].type, value, f"{key_path}.{name}")
        for name, value in settings.items()
    }
    try:
        return target_type(**values)
    except ConfigError as error:
        raise ConfigError(f"{key_path}: {error}") from None
