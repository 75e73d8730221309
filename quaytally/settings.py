"""Shipping agent configuration and defaults for the current reporting week."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date


@dataclass(frozen=True)
class Agent:
    """A shipping agent's line-up table and column mapping.

    `extras` lists the optional line-up columns that this agent provides.
    """

    name: str
    table: str
    quantity: str
    position: str = "position_date"
    etb: str = "etb"
    port: str = "port"
    product: str = "product"
    extras: tuple[str, ...] = ()

    @property
    def columns(self) -> dict[str, str]:
        """Mapping from standard line-up column names to this agent's source column names."""
        return {
            "port": self.port,
            "position_date": self.position,
            "etb": self.etb,
            "product": self.product,
            "quantity": self.quantity,
            **{extra: extra for extra in self.extras},
            "received_at": "received_at",
        }


MAIN_AGENT = Agent(
    "ATOL",
    "lineup_atol",
    quantity="qtty",
    extras=("vessel_id", "vessel", "call_id", "importer_id", "eta", "stage", "remarks"),
)
AGENTS = (
    MAIN_AGENT,
    Agent(
        "BRISA",
        "lineup_brisa",
        quantity="tonnage",
        extras=("vessel_id", "vessel", "origin"),
    ),
    Agent(
        "CORAL",
        "lineup_coral",
        quantity="quantity",
        extras=("vessel_id", "importer_id"),
    ),
    Agent("DUNA", "lineup_duna", quantity="weight", extras=("vessel_id", "berth")),
)

RUN_DATE = date(2026, 6, 13)
POSITION = date(2026, 6, 11)
ARRIVAL_MONTH = 5
OFFICIAL_YEAR = 2026

TRAIN_SHARE = 0.8


def get_agent_names(agents: Sequence[Agent]) -> list[str]:
    """Return the agent names in input order."""
    return [agent.name for agent in agents]
