"""Key columns, defaults and table schemas shared by all jobs.

A *config* identifies one experiment: two classes, an inclusive sample index threshold for the
train/test split, and a maximum number of training iterations.
"""

# Sentinel value for class2, meaning every class other than class1 (one-vs-all).
ALL = "All"
DEFAULT_THRESHOLD = 100
DEFAULT_ITERATIONS = 100
# The number of units in the penultimate layer of VGG16.
FULL_WIDTH = 4096

CLASS_PAIR_COLUMNS = ("class1", "class2")
CONFIG_COLUMNS = (*CLASS_PAIR_COLUMNS, "nb_training_data", "iteration_model")
REPORT_KEY = (*CONFIG_COLUMNS, "error")
DURATION_COLUMNS = ("total_duration", "training_duration", "prediction_duration")
# Sort key for run records; the record with the highest key is the latest.
RECORD_ORDER = ("run_ts", "source_file", "pos")

CONFIG_SCHEMA = (
    "class1 string, class2 string, nb_training_data int, iteration_model int"
)
METRICS_SCHEMA = "error double, total_duration double, training_duration double, prediction_duration double"
LINEAR_MODEL_SCHEMA = "weights array<double>, intercept double, threshold double"
IMAGE_STRUCT = (
    "struct<origin string, height int, width int, nchannels int, mode int, data binary>"
)

IMAGE_FILES_SCHEMA = "image_path string, modified_at timestamp_ntz, body binary"
IMAGE_FRAMES_SCHEMA = f"frame_id bigint, image {IMAGE_STRUCT}"
NETWORK_UNITS_SCHEMA = (
    "layer_name string, unit_index int, bias float, weights array<float>"
)
FEATURE_FILES_SCHEMA = (
    "file_id bigint, file_path string, written_at timestamp_ntz, body string"
)
FEATURE_VECTORS_SCHEMA = (
    "sample_id bigint, image_path string, class_name string, sample_index int, "
    "extracted_at timestamp_ntz, features array<float>"
)
EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>, label int"
EXPERIMENT_REQUESTS_SCHEMA = (
    "request_id bigint, class1 string, class2 string, index_thresholds array<int>, "
    "iteration_limits array<int>, force_training boolean"
)
SAVED_MODELS_SCHEMA = f"model_id bigint, {CONFIG_SCHEMA}, saved_at timestamp_ntz, meta_json string, {LINEAR_MODEL_SCHEMA}"
MODEL_FILES_SCHEMA = (
    "file_id bigint, file_path string, written_at timestamp_ntz, body binary"
)
RESULT_FILES_SCHEMA = "file_path string, written_at timestamp_ntz, body string"
RUN_HISTORY_SCHEMA = f"source_file string, pos int, run_ts timestamp_ntz, {CONFIG_SCHEMA}, {METRICS_SCHEMA}"
REPORT_SCHEMA = (
    "class1 string, class2 string, training_duration double, nb_training_data int, "
    "prediction_duration double, error double, iteration_model int"
)
REPORT_COLUMNS = tuple(field.split()[0] for field in REPORT_SCHEMA.split(","))
RUN_MARKS_SCHEMA = (
    f"run_id bigint, phase string, marked_at timestamp_ntz, run_kind string, {CONFIG_SCHEMA}, "
    "n_test bigint, n_wrong bigint"
)
