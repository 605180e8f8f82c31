"""Command-line options derived from a job's keyword-only parameters and their types."""

import argparse
import dataclasses
import inspect
import typing
from collections.abc import Callable, Sequence
from types import UnionType
from typing import Any, Literal


def add_arguments(parser: argparse.ArgumentParser, job: Callable) -> None:
    """Add one option per keyword-only parameter, or per field if the parameter is a dataclass."""
    group = parser.add_argument_group("job options")
    for parameter in _keyword_parameters(job):
        if dataclasses.is_dataclass(parameter.default):
            for field in dataclasses.fields(parameter.default):
                default = getattr(parameter.default, field.name)
                _add_option(
                    group, f"{parameter.name}_{field.name}", field.type, default
                )
        else:
            _add_option(group, parameter.name, parameter.annotation, parameter.default)


def values(args: argparse.Namespace) -> dict[str, Any]:
    """Build the job's keyword arguments from the parsed command line."""

    def get_value(parameter: inspect.Parameter) -> Any:
        if not dataclasses.is_dataclass(parameter.default):
            return getattr(args, parameter.name)
        field_names = (field.name for field in dataclasses.fields(parameter.default))
        overrides = {
            name: getattr(args, f"{parameter.name}_{name}") for name in field_names
        }
        return dataclasses.replace(parameter.default, **overrides)

    return {
        parameter.name: get_value(parameter)
        for parameter in _keyword_parameters(args.function)
    }


def _keyword_parameters(job: Callable) -> list[inspect.Parameter]:
    """Return the keyword-only parameters, excluding callables, which cannot be parsed from text."""
    return [
        parameter
        for parameter in inspect.signature(job, eval_str=True).parameters.values()
        if parameter.kind is parameter.KEYWORD_ONLY
        and typing.get_origin(_first_union_type(parameter.annotation)) is not Callable
    ]


def _add_option(group, name: str, annotation: Any, default: Any) -> None:
    option_type = _first_union_type(annotation)
    if option_type is bool:
        spec = {"action": "store_true"}
    elif typing.get_origin(option_type) is Literal:
        spec = {"choices": typing.get_args(option_type)}
    elif typing.get_origin(option_type) is Sequence:
        spec = {"type": typing.get_args(option_type)[0], "nargs": "+"}
    else:
        spec = {"type": option_type}
    if default is inspect.Parameter.empty:
        spec["required"] = True
    else:
        spec |= {"default": default, "help": "default: %(default)s"}
    group.add_argument(f"--{name.replace('_', '-')}", **spec)


def _first_union_type(annotation: Any) -> Any:
    is_union = typing.get_origin(annotation) in (UnionType, typing.Union)
    return typing.get_args(annotation)[0] if is_union else annotation
