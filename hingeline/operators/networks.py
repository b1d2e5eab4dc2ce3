"""Neural networks that extract feature vectors from images. The caller supplies their weights."""

from collections.abc import Callable, Sequence
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count

from hingeline.functions.matrices import as_matrix, dot_products
from hingeline.functions.pixels import (
    CHANNEL_MEANS,
    INPUT_SIZE,
    block_means,
    subtract_channel_means,
)
from hingeline.sources.files import HadoopPath
from hingeline.sources.slices import SlicedTable

LAYERS = ("fc1", "fc2", "logits")
EMBEDDING_LAYER = "fc2"
POOLING_BLOCK = 32


class Network(Protocol):
    """A picklable feature extractor that is loaded as an inference function on the executors.

    It takes `side` x `side` pixel images and returns `width` features for each.
    """

    side: int
    width: int

    def load(self) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function that maps an image batch to a feature matrix. Called once per task."""


class DenseNetwork:
    """Average pooling of the input tensor, followed by fully connected layers with ReLU."""

    def __init__(
        self, layers: list[SlicedTable], width: int, block: int = POOLING_BLOCK
    ):
        self.layers = layers
        self.width = width
        self.block = block
        self.side = INPUT_SIZE

    def matrices(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the weights and biases of each layer."""
        layers = (pa.concat_batches(list(layer)) for layer in self.layers)
        return [
            (as_matrix(units["weights"]), units["bias"].to_numpy()) for units in layers
        ]

    def load(self) -> Callable[[np.ndarray], np.ndarray]:
        layers = self.matrices()

        def embed(images):
            activations = block_means(images, self.block)
            for weights, biases in layers:
                activations = np.maximum(
                    dot_products(activations, weights) + biases, 0.0
                )
            return activations

        return embed


class OnnxNetwork(NamedTuple):
    """A model that ONNX Runtime runs on mean-centred BGR tensors."""

    uri: str
    width: int
    output: str | None
    side: int
    means: tuple[float, float, float]

    def load(self) -> Callable[[np.ndarray], np.ndarray]:
        import onnxruntime

        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        filesystem, path = FileSystem.from_uri(self.uri)
        with filesystem.open_input_stream(path) as model_file:
            session = onnxruntime.InferenceSession(model_file.read(), options)
        (model_input,) = session.get_inputs()
        output_name = self.output or session.get_outputs()[0].name

        def embed(images):
            tensors = subtract_channel_means(images, self.means)
            if model_input.shape[1] == 3:
                tensors = tensors.transpose(0, 3, 1, 2)
            batches = tensors[:, None] if model_input.shape[0] == 1 else [tensors]
            outputs = [
                session.run([output_name], {model_input.name: batch})[0]
                for batch in batches
            ]
            return np.concatenate(outputs).reshape(len(images), self.width)

        return embed


def dense_network(
    units: DataFrame,
    output_layer: str = EMBEDDING_LAYER,
    layers: Sequence[str] = LAYERS,
) -> DenseNetwork:
    """Build a network from a table of units, taking `layers` in order through `output_layer`.

    Layers can be any size: tasks read large ones from the shared directory.
    """
    layer_names = list(layers[: layers.index(output_layer) + 1])
    units_by_layer = units.where(col("layer_name").isin(layer_names)).groupBy(
        "layer_name"
    )
    shape_rows = units_by_layer.agg(count("*"), F.max(array_size("weights"))).collect()
    shapes = {name: (n_units, n_inputs) for name, n_units, n_inputs in shape_rows}

    def build_layer(name: str) -> SlicedTable:
        if name not in shapes:
            raise ValueError(f"the network has no layer {name!r}")
        layer_units = units.where(col("layer_name") == name).select(
            "unit_index", "bias", "weights"
        )
        return SlicedTable(layer_units, shapes[name][1], order=["unit_index"])

    return DenseNetwork(
        [build_layer(name) for name in layer_names], shapes[output_layer][0]
    )


def onnx_network(
    spark: SparkSession,
    path: str,
    width: int,
    output: str | None = None,
    side: int = INPUT_SIZE,
    means: tuple[float, float, float] = CHANNEL_MEANS,
) -> OnnxNetwork:
    """Wrap a pretrained ONNX model, such as VGG16 exported up to its penultimate layer.

    Tasks read the file from shared storage, so its size does not matter. The graph may be
    channels-first or channels-last, and take one tensor or a batch. `output` names the graph
    output to use and defaults to the first.
    """
    return OnnxNetwork(HadoopPath(spark, path).uri(), width, output, side, means)
