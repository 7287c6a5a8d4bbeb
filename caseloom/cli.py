"""Command-line interface. Each job is a subcommand, with its parameters exposed as options."""

import argparse
import inspect
import json
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from typing import get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame

from caseloom.analytics import cohorts, extracts, hazards, survival
from caseloom.curation import (
    drafting,
    dx_classifier,
    imputation,
    previews,
    sheets,
    suggestions,
)
from caseloom.followup import events, visits
from caseloom.history import current_records, drift, record_versions, release_changes
from caseloom.identity import (
    crosswalk,
    linkage,
    matching,
    numbering,
    person_numbers,
    repeats,
)
from caseloom.imaging import listings, owners
from caseloom.plans import (
    by_dictionary,
    core,
    gct,
    manifest,
    ose,
    pdx,
    publication,
    release,
    rms,
    solid,
)
from caseloom.privacy import consent, public_edition
from caseloom.quality import (
    export_checks,
    profiles,
    quarantine,
    reconciliation,
    registry_checks,
    report,
)
from caseloom.session import build_session
from caseloom.sources import ingest
from caseloom.sources.csv_files import write_csv
from caseloom.sources.exports import InputFolders
from caseloom.streaming import inbox

_MODULES = (
    *(
        ingest,
        ose,
        rms,
        pdx,
        gct,
        solid,
        core,
        release,
        manifest,
        publication,
        by_dictionary,
    ),
    *(report, registry_checks, export_checks, quarantine, profiles, reconciliation),
    *(numbering, crosswalk, repeats, linkage, matching, person_numbers),
    *(sheets, previews, suggestions, drafting, dx_classifier, imputation),
    *(owners, listings, visits, events),
    *(current_records, record_versions, drift, release_changes),
    *(cohorts, extracts, survival, hazards),
    *(consent, public_edition),
    inbox,
)

# These jobs read state from their previous output, so --output-folder is required.
_STATEFUL_JOBS = (
    crosswalk.carry_ids_across_releases,
    current_records.upsert_core_deliveries,
    consent.withdraw_patients,
)


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover jobs: public functions whose first two parameters are ``spark`` and ``input_folder``."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2]
        == ["spark", "input_folder"]
    }


def _get_argument_kwargs(hint: type) -> dict:
    """Return the ``add_argument`` keyword arguments for a parameter's type hint."""
    value_type = (get_args(hint) or [hint])[0]
    if value_type is bool:
        return {"action": argparse.BooleanOptionalAction}
    if get_origin(value_type) is Mapping:
        return {"type": json.loads, "metavar": "JSON"}
    accepts_multiple = hint == InputFolders or get_origin(hint) is Sequence
    return {
        "type": date.fromisoformat if value_type is date else value_type,
        "nargs": "+" if accepts_multiple else None,
    }


def _add_options(
    subparser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    hints = get_type_hints(job)
    for name, parameter in list(inspect.signature(job).parameters.items())[1:]:
        kwargs = _get_argument_kwargs(hints[name])
        if parameter.default is parameter.empty or (
            name == "output_folder" and job in _STATEFUL_JOBS
        ):
            kwargs["required"] = True
        else:
            kwargs |= {"default": parameter.default, "help": "default: %(default)s"}
        subparser.add_argument(f"--{name.replace('_', '-')}", **kwargs)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="caseloom", description="Build, check and query a patient registry."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs().items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        _add_options(subparser, job)
        subparser.add_argument(
            "--save-csv",
            metavar="FOLDER",
            help="write the whole result to this new folder",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job, then write its result as CSV or show the first rows."""
    options = vars(build_parser().parse_args(argv))
    job = jobs()[options.pop("job")]
    csv_folder = options.pop("save_csv")
    result = job(build_session(), **options)
    if csv_folder:
        write_csv(result, csv_folder)
    else:
        result.show()
