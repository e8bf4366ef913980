"""Wordings by which texts state their licence: notices of one line, and the permission texts and headers themselves."""

from __future__ import annotations

_AS_IS = ("THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, "
          "BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED.")
_BSD_2 = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:\n"
          "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.\n"
          "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
          "documentation and/or other materials provided with the distribution.\n")
_BSD_3 = ("3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from "
          "this software without specific prior written permission.\n")


def _gnu_header(name: str, version: str) -> str:
    return (f"This program is free software: you can redistribute it and/or modify it under the terms of the {name} as published by the Free Software "
            f"Foundation, either version {version} of the License, or (at your option) any later version.\n"
            f"This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of "
            f"MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details.")


#: Names as they appear in notices, by SPDX identifier.
NAMES = {
    "MIT": ["MIT License"],
    "ISC": ["ISC License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache 2.0 License"],
    "GPL-2.0": ["GNU General Public License, version 2", "GPLv2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GPLv3"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1", "LGPLv2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "LGPLv3"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "AGPLv3"],
    "MPL-2.0": ["Mozilla Public License, version 2.0"],
    "EPL-2.0": ["Eclipse Public License, version 2.0"],
    "BSL-1.0": ["Boost Software License, Version 1.0"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-ND-4.0": ["CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-NC-SA-4.0": ["CC BY-NC-SA 4.0", "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"],
    "CC-BY-NC-ND-4.0": ["CC BY-NC-ND 4.0", "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License"],
    "CC0-1.0": ["CC0 1.0", "Creative Commons Zero 1.0 Universal License"],
    "Unlicense": ["Unlicense"],
    "0BSD": ["Zero-Clause BSD License"],
    "Zlib": ["zlib License"],
    "WTFPL": ["WTFPL"],
    "EUPL-1.2": ["EUPL 1.2", "European Union Public Licence 1.2"],
    "OFL-1.1": ["SIL Open Font License, Version 1.1"],
    "Artistic-2.0": ["Artistic License 2.0"],
}

#: The kinds of Creative Commons licences and how their names go on after "Creative Commons Attribution".
_CREATIVE_COMMONS = {"BY": "", "BY-SA": "-ShareAlike", "BY-ND": "-NoDerivatives", "BY-NC": "-NonCommercial", "BY-NC-SA": "-NonCommercial-ShareAlike",
                     "BY-NC-ND": "-NonCommercial-NoDerivatives"}
NAMES |= {f"CC-{kind}-{version}": [f"CC {kind} {version}", f"Creative Commons Attribution{more} {version} License"]
          for version in ("2.0", "2.5", "3.0") for kind, more in _CREATIVE_COMMONS.items()}

#: Shorter names, besides the identifiers themselves.
SHORT_NAMES = {
    "Apache-2.0": ["Apache License 2.0", "Apache 2"],
    "BSD-2-Clause": ["2-Clause BSD License"],
    "BSD-3-Clause": ["3-Clause BSD License", "Modified BSD License", "Revised BSD License"],
    "GPL-2.0": ["GPL v2", "GPL version 2"],
    "GPL-3.0": ["GPL v3", "GPL version 3"],
    "LGPL-2.1": ["LGPL v2.1", "LGPL version 2.1"],
    "LGPL-3.0": ["LGPL v3", "LGPL version 3"],
    "AGPL-3.0": ["AGPL v3", "AGPL version 3"],
    "CC0-1.0": ["CC0"],
}

#: Openings of notices; the name of a licence follows.
OPENINGS = ["Licensed under the", "Released under the", "This work is licensed under the",
            "Licensed under", "Released under", "Distributed under", "Available under", "Published under"]

PERMISSIONS = {
    "MIT": ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "
            "\"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, "
            "distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
            "following conditions:\nThe above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."),
    "ISC": ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above "
            "copyright notice and this permission notice appear in all copies."),
    "BSD-2-Clause": _BSD_2 + _AS_IS,
    "BSD-3-Clause": _BSD_2 + _BSD_3 + _AS_IS,
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain "
                   "a copy of the License at http://www.apache.org/licenses/LICENSE-2.0\nUnless required by applicable law or agreed to in writing, software "
                   "distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."),
    "GPL-2.0": _gnu_header("GNU General Public License", "2"),
    "GPL-3.0": _gnu_header("GNU General Public License", "3"),
    "LGPL-2.1": _gnu_header("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": _gnu_header("GNU Lesser General Public License", "3"),
    "AGPL-3.0": _gnu_header("GNU Affero General Public License", "3"),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, "
                "You can obtain one at https://mozilla.org/MPL/2.0/."),
    "Unlicense": ("This is free and unencumbered software released into the public domain.\nAnyone is free to copy, modify, publish, use, compile, sell, or "
                  "distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means."),
}


def names() -> list[tuple[str, str]]:
    """(SPDX identifier, name) of every licence; the identifier is one of its names."""
    return [(spdx, name) for spdx, known in NAMES.items() for name in dict.fromkeys([*known, *SHORT_NAMES.get(spdx, []), spdx])]


def fields() -> list[tuple[str, str]]:
    """(SPDX identifier, wording) of the tags and fields that give a licence in source files, package descriptions and pages."""
    return [(spdx, f"SPDX-License-Identifier: {spdx}") for spdx in NAMES] + [(spdx, f"{word}: {name}") for spdx, name in names() for word in ("License", "Licence")]


def templates() -> list[tuple[str, str]]:
    """(SPDX identifier, wording) of every notice, link to a licence and permission text."""
    notices = [(spdx, f"{opening} {name}.") for spdx, name in names() for opening in OPENINGS]
    links = [(f"CC-{kind}-{version}", f"creativecommons.org/licenses/{kind.lower()}/{version}") for version in ("2.0", "2.5", "3.0", "4.0") for kind in _CREATIVE_COMMONS]
    return notices + links + list(PERMISSIONS.items())
