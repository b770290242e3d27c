"""Notice templates for detecting public licences.

Each entry is a (label, text) pair. Braces mark key phrases, which must match exactly.
"""

# Basic licence phrases, for which a scan also reports match counts and positions.
BASE_PHRASES = (
    ("cc-by", "{cc by}"),
    ("gpl", "{general public license}"),
    ("reserved", "{all rights reserved}"),
)

NOTICES = (
    ("agpl", "GNU {Affero General Public License}"),
    ("apache-2.0", "Licensed under the {Apache License, Version 2.0}"),
    ("apache-2.0", "{apache.org/licenses/LICENSE-2.0}"),
    ("apache-2.0", "{SPDX-License-Identifier: Apache-2.0}"),
    (
        "bsd",
        "{Redistribution and use} in {source and binary forms}, with or without modification, "
        "are permitted provided that the following conditions are met",
    ),
    (
        "bsd-3-clause",
        "nor the names of its contributors may be used to {endorse or promote} products derived "
        "from this software without specific {prior written permission}",
    ),
    ("bsl-1.0", "Distributed under the {Boost Software License}, Version 1.0"),
    ("cc-by", "{Creative Commons Attribution 4.0} International"),
    ("cc-by-nc", "{CC BY-NC}"),
    ("cc-by-nc", "{Creative Commons Attribution-NonCommercial}"),
    ("cc-by-nd", "{CC BY-ND}"),
    ("cc-by-nd", "{Creative Commons Attribution-NoDerivatives}"),
    ("cc-by-sa", "{CC BY-SA}"),
    ("cc-by-sa", "{Creative Commons Attribution-ShareAlike}"),
    ("cc0", "{CC0 1.0} Universal"),
    ("epl", "{Eclipse Public License}"),
    ("gfdl", "GNU {Free Documentation License}"),
    ("gpl-2.0", "{GNU General Public License, version 2}"),
    (
        "gpl-2.0",
        "under the terms of the {GNU General Public License} as published by the Free Software "
        "Foundation; {either version 2} of the License",
    ),
    ("gpl-3.0", "{GNU General Public License, version 3}"),
    (
        "gpl-3.0",
        "under the terms of the {GNU General Public License} as published by the Free Software "
        "Foundation, {either version 3} of the License",
    ),
    (
        "isc",
        "{Permission to use, copy, modify}, and/or distribute this software for any purpose "
        "{with or without fee} is hereby granted",
    ),
    ("lgpl", "GNU {Lesser General Public License}"),
    ("mit", "Released under the {MIT License}"),
    ("mit", "{SPDX-License-Identifier: MIT}"),
    (
        "mit",
        "{Permission is hereby granted}, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "{without restriction}",
    ),
    ("mpl", "subject to the terms of the {Mozilla Public License}"),
    (
        "unlicense",
        "This is {free and unencumbered software} released into the {public domain}",
    ),
)

# Stop words: too common in prose to index, even if few notices contain them.
FUNCTION_WORDS = frozenset(
    "all and any are as be by for from in into is it its may nor of or that the this to under "
    "with".split()
)
