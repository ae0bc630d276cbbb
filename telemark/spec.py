"""Declarative description of a telemetry report.

A report is one JSON object with three sections.  The names below are the
keys devices send; they must match exactly (key lookup is case-sensitive).
Section names are parameters of :class:`ReportSpec` so that a deployment can
use another key for the device section.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Error codes recorded per section and per line.
NO_ERROR = "NO_ERROR"
INVALID_JSON = "INVALID_JSON"
NO_METRICS = "NO_METRICS"

# Constant command name carried in every acknowledgement.
ACK_COMMAND = "report_status"

# Device section: output order of the seven required fields, and their kinds.
DEVICE_FIELDS = (
    "macAddress",
    "productId",
    "productName",
    "colorId",
    "colorName",
    "FirmwareVersion",
    "AppVersion",
)
DEVICE_INT_FIELDS = ("productId", "colorId")

# Optional integer counters of the device-counter section (flat layout).
DEVICE_COUNTERS = (
    "Broadcaster",
    "Receiver",
    "CriticalTemperatureShutDown",
    "PowerOnOffCount",
    "EQSettings",
    "PowerBankUsage",
)

# Optional integer counters of the app-counter section (flat layout).
APP_COUNTERS = (
    "SpeakerMode_Stereo",
    "SpeakerMode_Party",
    "SpeakerMode_Single",
    "AppToneToggle",
    "AppMFBMode",
    "AppHFPToggle",
    "AppEQMode",
)

# Nested speaker-mode object inside the app section: nested key -> flat counter.
SPEAKER_MODE_KEY = "SpeakerMode"
SPEAKER_MODES = (
    ("Stereo", "SpeakerMode_Stereo"),
    ("Party", "SpeakerMode_Party"),
    ("Single", "SpeakerMode_Single"),
)

# Nested layout: every leaf is a required integer, named by its path.
NESTED_DEVICE_LEAVES = (
    ("Broadcaster",),
    ("Receiver",),
    ("CriticalTemperatureShutDown",),
    ("PowerBankUsage",),
    ("PowerOnOffCount",),
    ("EQSettings", "Indoor"),
    ("EQSettings", "Outdoor"),
)
NESTED_APP_LEAVES = (
    ("SpeakerMode", "Stereo"),
    ("SpeakerMode", "Party"),
    ("SpeakerMode", "Single"),
    ("OTAStatus", "Success"),
    ("OTAStatus", "Failure"),
    ("OTAStatus", "Duration"),
    ("AppSettings", "AppToneToggle", "On"),
    ("AppSettings", "AppToneToggle", "Off"),
    ("AppSettings", "AppMFBMode", "VoiceAssist"),
    ("AppSettings", "AppMFBMode", "PlayPause"),
    ("AppSettings", "AppHFPToggle", "On"),
    ("AppSettings", "AppHFPToggle", "Off"),
    ("AppSettings", "AppEQMode", "Indoor"),
    ("AppSettings", "AppEQMode", "Outdoor"),
    ("AppSettings", "AppDevMode", "Indoor"),
    ("AppSettings", "AppDevMode", "Outdoor"),
)

# Default batch length: the ingest job cuts its input into 30-second intervals.
BATCH_SECONDS = 30

# Default alert: more than four temperature shutdowns in one batch.
ALERT_FEATURE = "CriticalTemperatureShutDown"
ALERT_THRESHOLD = 4


def leaf_column(path: tuple[str, ...]) -> str:
    """Column name of a nested leaf: its path joined with underscores."""
    return "_".join(path)


@dataclass(frozen=True)
class ReportSpec:
    """Section keys of a report; counters and fields are fixed by the format."""

    device_section: str = "device"
    device_metrics_section: str = "DeviceAnalytics"
    app_metrics_section: str = "AppAnalytics"
    device_counters: tuple[str, ...] = field(default=DEVICE_COUNTERS)
    app_counters: tuple[str, ...] = field(default=APP_COUNTERS)

    @property
    def sections(self) -> tuple[str, str, str]:
        return (self.device_section, self.device_metrics_section, self.app_metrics_section)

    def known_keys(self) -> dict[str, tuple[str, ...]]:
        """Keys the spec knows: top level ("") and inside each section."""
        return {
            "": self.sections,
            self.device_section: DEVICE_FIELDS,
            self.device_metrics_section: self.device_counters,
            self.app_metrics_section: self.app_counters + (SPEAKER_MODE_KEY,),
        }


DEFAULT_SPEC = ReportSpec()
