"""The six chargeable components of a bill: a fixed daily charge and five time-of-use bands."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Component:
    """A bill component: its name in schedules and billed lines, its usage column, and its units."""

    name: str
    usage_column: str
    quantity_unit: str = "kWh"
    price_unit: str = "$/kWh"


FIXED = Component("Fixed Daily Charge", "icp_days", "connection days", "$/con/day")
ZERO_RATED = Component("Super Off Peak", "super_off_peak_kwh")
BANDS = (
    Component("Weekend", "weekend_kwh"),
    Component("Peak", "peak_kwh"),
    Component("Shoulder", "shoulder_kwh"),
    Component("Off Peak", "off_peak_kwh"),
    ZERO_RATED,
)
COMPONENTS = (FIXED, *BANDS)

COMPONENT_NAMES = tuple(component.name for component in COMPONENTS)
QUANTITY_COLUMNS = tuple(component.usage_column for component in COMPONENTS)
BAND_COLUMNS = tuple(band.usage_column for band in BANDS)
