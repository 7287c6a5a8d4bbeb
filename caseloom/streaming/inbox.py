"""Run a named streaming job over a folder of incoming files."""

from pyspark.sql import DataFrame, SparkSession

from caseloom.plans.solid import SOLID
from caseloom.sources.exports import Exports, InputFolders
from caseloom.streaming.images import count_arriving_images, match_images_to_samples
from caseloom.streaming.progress import read_inbox
from caseloom.streaming.records import (
    assign_arriving_ids,
    harmonize_arriving_ose,
    monitor_codes,
)
from caseloom.streaming.visits import pass_visits_once, track_vital_status


def run_stream(
    spark: SparkSession,
    input_folder: InputFolders,
    stream: str,
    inbox_folder: str,
    output_folder: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Process the files added to ``<inbox_folder>/<export>`` since the stream's last run.

    The streams are harmonize_ose, patient_ids, codebook_monitor, distinct_visits, vital_status,
    image_counts and image_samples. The input folder holds the static inputs: the metadata, and the core
    export whose ID sequence new IDs must continue.
    """
    static_inputs = Exports(spark, input_folder)

    def read_stream(export_name: str) -> DataFrame:
        return read_inbox(
            spark, f"{inbox_folder}/{export_name}", export_name, files_per_batch
        )

    match stream:
        case "harmonize_ose":
            return harmonize_arriving_ose(
                read_stream("ose_clinical"),
                static_inputs.rules,
                static_inputs.dictionary,
                output_folder,
            )
        case "patient_ids":
            return assign_arriving_ids(
                read_stream(SOLID.export),
                SOLID,
                static_inputs.read("core_patients"),
                output_folder,
            )
        case "codebook_monitor":
            return monitor_codes(
                read_stream("core_patients"),
                static_inputs.rules.codebook,
                output_folder,
            )
        case "distinct_visits":
            return pass_visits_once(read_stream("gct_visits"), output_folder)
        case "vital_status":
            return track_vital_status(read_stream("gct_visits"), output_folder)
        case "image_counts":
            return count_arriving_images(read_stream("path_images"), output_folder)
        case "image_samples":
            return match_images_to_samples(
                read_stream("path_images"), read_stream("specimens"), output_folder
            )
    raise ValueError(f"There is no stream named {stream!r}")
