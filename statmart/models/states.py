"""Mappings from the state names used in the gazette to official state codes."""

# The accepted normalised spellings of the 32 states, with their official codes. A source can override
# this mapping with its own `alias_entidades` table.
STATE_CODES = {
    "aguascalientes": "01",
    "baja california": "02",
    "baja california sur": "03",
    "campeche": "04",
    "coahuila": "05",
    "colima": "06",
    "chiapas": "07",
    "chihuahua": "08",
    "ciudad de mexico": "09",
    "distrito federal": "09",
    "durango": "10",
    "guanajuato": "11",
    "guerrero": "12",
    "hidalgo": "13",
    "jalisco": "14",
    "mexico": "15",
    "michoacan": "16",
    "morelos": "17",
    "nayarit": "18",
    "nuevo leon": "19",
    "oaxaca": "20",
    "puebla": "21",
    "queretaro": "22",
    "quintana roo": "23",
    "san luis potosi": "24",
    "sinaloa": "25",
    "sonora": "26",
    "tabasco": "27",
    "tamaulipas": "28",
    "tlaxcala": "29",
    "veracruz": "30",
    "yucatan": "31",
    "zacatecas": "32",
}

# The five states of the compact variant, under their current names only.
COMPACT_STATE_CODES = {
    name: STATE_CODES[name]
    for name in ("ciudad de mexico", "guanajuato", "jalisco", "nuevo leon", "puebla")
}
