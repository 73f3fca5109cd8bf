"""Example of plugging pandas functions into triage. Outputs are left raw because triage normalizes them."""

import pandas as pd

from quaydesk.operators.reading import Reader, make_batch_step
from quaydesk.session import register_module_for_executors

CONTAINER_KEYWORD = "container "


def classify(bodies: pd.Series) -> pd.Series:
    """Classify emails that mention a container as tracking inquiries, and all others as invoice inquiries."""
    return bodies.str.contains(CONTAINER_KEYWORD, regex=False).map(
        {True: "Track and Trace\n", False: "invoice"}
    )


def extract(bodies: pd.Series) -> pd.Series:
    """Extract the token after the first "container" if it contains a digit; otherwise return "none"."""
    tokens = bodies.str.extract(f"{CONTAINER_KEYWORD}([^ ]*)", expand=False).fillna("")
    return tokens.where(tokens.str.contains("[0-9]"), "none")


def write(rows: pd.DataFrame) -> pd.Series:
    """Compose a reply containing the shipment status."""
    return " Status: " + rows["status"].fillna("")


def build_sample_reader() -> Reader:
    """Build a ``Reader`` that runs ``classify``, ``extract`` and ``write`` as batch triage steps."""
    register_module_for_executors(__name__)
    return Reader(
        make_batch_step(classify), make_batch_step(extract), make_batch_step(write)
    )
