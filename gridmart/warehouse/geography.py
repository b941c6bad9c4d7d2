"""Geographic reference data used to enrich the circuit and driver dimensions."""

# Maps alternative country names to the canonical names used in the warehouses.
COUNTRY_ALIASES = {"United States": "USA"}

# Host countries by continent. Unlisted countries default to Europe.
DEFAULT_CONTINENT = "Europe"
COUNTRIES_BY_CONTINENT = {
    "Asia": (
        "Azerbaijan",
        "Bahrain",
        "China",
        "India",
        "Japan",
        "Korea",
        "Malaysia",
        "Qatar",
        "Saudi Arabia",
        "Singapore",
        "UAE",
    ),
    "North America": ("Canada", "Mexico", "USA"),
    "South America": ("Argentina", "Brazil"),
    "Oceania": ("Australia",),
    "Africa": ("Morocco", "South Africa"),
}
CONTINENTS = (DEFAULT_CONTINENT, *COUNTRIES_BY_CONTINENT)
CONTINENT_OF_COUNTRY = {
    country: continent
    for continent, countries in COUNTRIES_BY_CONTINENT.items()
    for country in countries
}

# Maps each nationality to its country, using the same names as the circuit dimension.
COUNTRY_OF_NATIONALITY = {
    "American": "USA",
    "American-Italian": "USA",
    "Argentine": "Argentina",
    "Argentine-Italian": "Argentina",
    "Argentinian": "Argentina",
    "Australian": "Australia",
    "Austrian": "Austria",
    "Belgian": "Belgium",
    "Brazilian": "Brazil",
    "British": "UK",
    "Canadian": "Canada",
    "Chilean": "Chile",
    "Chinese": "China",
    "Colombian": "Colombia",
    "Czech": "Czech Republic",
    "Danish": "Denmark",
    "Dutch": "Netherlands",
    "East German": "Germany",
    "Finnish": "Finland",
    "French": "France",
    "German": "Germany",
    "Hong Kong": "Hong Kong",
    "Hungarian": "Hungary",
    "Indian": "India",
    "Indonesian": "Indonesia",
    "Irish": "Ireland",
    "Italian": "Italy",
    "Japanese": "Japan",
    "Liechtensteiner": "Liechtenstein",
    "Malaysian": "Malaysia",
    "Mexican": "Mexico",
    "Monegasque": "Monaco",
    "New Zealander": "New Zealand",
    "Polish": "Poland",
    "Portuguese": "Portugal",
    "Rhodesian": "Rhodesia",
    "Russian": "Russia",
    "South African": "South Africa",
    "Spanish": "Spain",
    "Swedish": "Sweden",
    "Swiss": "Switzerland",
    "Thai": "Thailand",
    "Uruguayan": "Uruguay",
    "Venezuelan": "Venezuela",
}
