"""Session settings that force small inputs through the skew-handling code paths for hot keys and hubs."""

from polyloom.plans.ordered import LARGE_KEY_SETTING
from polyloom.plans.products import HUB_MIN_ROWS_SAVED_SETTING, HUB_SIZE_SETTING

FORCE_SKEW_HANDLING_SETTINGS = {
    LARGE_KEY_SETTING: 0,
    HUB_SIZE_SETTING: 2,
    HUB_MIN_ROWS_SAVED_SETTING: 0,
}
