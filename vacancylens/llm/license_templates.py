"""Templates for detecting licence notices in text."""

from typing import NamedTuple


class Template(NamedTuple):
    """A licence notice template. A match needs every phrase in braces and a ``min_coverage`` fraction of all words."""

    label: str
    wording: str
    min_coverage: float = 0.8


# Name-only templates for the three most common licences.
NAME_TEMPLATES = (
    Template("mit", "{MIT License}"),
    Template("apache", "{Apache License}"),
    Template("gpl", "{General Public License}"),
)

# Opening sentences of standard licence notices, common short forms and SPDX tags.
NOTICE_TEMPLATES = (
    Template(
        "mit",
        "{Permission is hereby granted, free of charge}, to any person obtaining a copy of this software "
        "and associated documentation files (the Software), to deal in the Software {without restriction}",
    ),
    Template("mit", "{SPDX-License-Identifier: MIT}"),
    Template(
        "apache",
        "Licensed under the {Apache License}, Version 2.0 (the License); you may not use this file "
        "except in compliance with the License.",
    ),
    Template("apache", "{SPDX-License-Identifier: Apache}"),
    Template(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the "
        "{GNU General Public License} as published by the Free Software Foundation",
    ),
    Template("gpl", "{SPDX-License-Identifier: GPL}"),
    Template("lgpl", "GNU {Lesser General Public License}"),
    Template("lgpl", "{SPDX-License-Identifier: LGPL}"),
    Template("agpl", "GNU {Affero General Public License}"),
    Template("agpl", "{SPDX-License-Identifier: AGPL}"),
    Template(
        "bsd",
        "{Redistribution and use in source and binary forms}, with or without modification, "
        "{are permitted} provided that the following conditions are met",
    ),
    Template("bsd", "{SPDX-License-Identifier: BSD}"),
    Template(
        "isc",
        "{Permission to use, copy, modify}, and/or distribute this software for any purpose "
        "{with or without fee is hereby granted}",
    ),
    Template(
        "mpl",
        "This Source Code Form is subject to the terms of the {Mozilla Public License}, v. 2.0.",
        0.5,
    ),
    Template("mpl", "{SPDX-License-Identifier: MPL}"),
    Template(
        "unlicense",
        "This is {free and unencumbered software} released into the {public domain}.",
    ),
    Template("cc0", "{CC0 1.0} Universal", 0.75),
    Template("cc-by", "{CC BY 4.0}"),
    Template(
        "cc-by",
        "licensed under a {Creative Commons Attribution 4.0} International License",
        0.6,
    ),
    Template("cc-by-sa", "{CC BY-SA}"),
    Template(
        "cc-by-sa",
        "licensed under a {Creative Commons Attribution-ShareAlike} 4.0 International License",
        0.5,
    ),
    Template("cc-by-nc", "{CC BY-NC}"),
    Template(
        "cc-by-nc",
        "licensed under a {Creative Commons Attribution-NonCommercial} 4.0 International License",
        min_coverage=0.5,
    ),
    Template("all-rights-reserved", "{All rights reserved}"),
)

TEMPLATES = (*NAME_TEMPLATES, *NOTICE_TEMPLATES)
