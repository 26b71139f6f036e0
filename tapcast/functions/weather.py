"""Response curves that model the effect of weather on demand."""

from pyspark.sql import Column
from pyspark.sql.functions import exp, tanh, try_divide


def temperature_response(
    tmax: Column, baseline: Column, amplitude: Column, midpoint: Column, width: Column
) -> Column:
    """Evaluate a tanh curve around `baseline`, steepest at the temperature `midpoint`. Return null if `width` is 0."""
    return baseline + amplitude * tanh(try_divide(tmax - midpoint, width))


def rain_response(rain: Column, max_reduction: Column, decay_rate: Column) -> Column:
    """Return a factor that decays exponentially from 1 towards `1 - max_reduction` as recent rainfall increases."""
    return 1 - max_reduction * (1 - exp(-decay_rate * rain))
