"""Configuration for the transformation pipeline."""

from __future__ import annotations

from dataclasses import dataclass

TRANSFORMATION_VERSION = "2.0.0"


@dataclass(frozen=True)
class TransformConfig:
    """Flags that enable each transformation phase, and window sizes in bars.

    The output schema is fixed: ``ma_7`` holds the short moving average regardless of ``short_period``. Columns
    from a disabled phase are still present and contain nulls.
    """

    technical_indicators: bool = True
    sector_analysis: bool = True
    risk_metrics: bool = True
    short_period: int = 7
    long_period: int = 30
    volatility_window: int = 30
    rsi_period: int = 14

    def __post_init__(self) -> None:
        for name in ("short_period", "long_period", "volatility_window", "rsi_period"):
            window_size = getattr(self, name)
            if not isinstance(window_size, int) or window_size < 1:
                raise ValueError(
                    f"{name} must be a whole number of bars, at least 1; got {window_size!r}"
                )

    @property
    def lookback(self) -> int:
        """Maximum number of preceding bars needed to compute a bar's indicators."""
        return max(
            self.short_period - 1,
            self.long_period - 1,
            self.volatility_window - 1,
            self.rsi_period,
        )


DEFAULT_CONFIG = TransformConfig()
