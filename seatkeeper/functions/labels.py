"""Display labels for the codes used in reports."""

from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column
from pyspark.sql.functions import create_map, lit, try_element_at

from seatkeeper.functions.columns import ColumnOrName

# Chile's regions by their official number.
REGIONS = {
    1: "Tarapacá",
    2: "Antofagasta",
    3: "Atacama",
    4: "Coquimbo",
    5: "Valparaíso",
    6: "O'Higgins",
    7: "Maule",
    8: "Biobío",
    9: "Araucanía",
    10: "Los Lagos",
    11: "Aysén",
    12: "Magallanes",
    13: "Metropolitana",
    14: "Los Ríos",
    15: "Arica y Parinacota",
    16: "Ñuble",
}

# School administration types. Both municipal codes map to the same label.
ADMINISTRATIONS = {
    1: "Municipal",
    2: "Municipal",
    3: "Part. Subvencionado",
    4: "Part. Pagado",
    5: "Adm. Delegada",
    6: "Slep",
}
FEE_PAYING_PRIVATE = 4


def label(code: ColumnOrName, labels: Mapping[int, str]) -> Column:
    """Look up the label for a code. Return null if the code is null or unknown."""
    label_map = create_map(*map(lit, chain.from_iterable(labels.items())))
    return try_element_at(label_map.cast("map<bigint, string>"), code)
