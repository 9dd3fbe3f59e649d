"""Signature rules of the licence scan: label = expression over words.

Words are lower case and joined by single spaces; `@` marks the keyword
that must be present before a rule is tried. A version such as 2.0 reads as
two words. Earlier rules win ties.
"""

# Phrases that are always reported, whatever else covers them.
BASE_PHRASES = (
    ("mit", "under the @mit license"),
    ("apache-2", "@apache license version 2"),
    ("cc-by-nc", "@cc by nc"),
)

# Sentences from licence texts and headers that settle the licence.
NOTICES = """
mit = permission is hereby granted free of @charge to any person obtaining a copy of this software and associated
mit = released under the @mit licen[sc]e
mit = licensed under the @mit licen[sc]e
mit = distributed under the @mit licen[sc]e
mit-0 = @mit no attribution
isc = permission to use copy modify and or @distribute this software for any purpose with or without fee
0bsd = @0bsd
apache-2.0 = licensed under the @apache licen[sc]e version 2(?: 0)?
apache-2.0 = @apache licen[sc]e version 2 0
apache-2.0 = @apache org licenses license 2 0
apache-1.1 = @apache software licen[sc]e version 1 1
apache-1.0 = @apache software licen[sc]e version 1 0
gpl-1.0 = @gnu general public licen[sc]e version 1
gpl-2.0 = @gnu general public licen[sc]e (?:version|v) ?2
gpl-2.0-or-later = @gnu general public licen[sc]e .{0,60}either version 2 of the licen[sc]e or
gpl-3.0 = @gnu general public licen[sc]e (?:version|v) ?3
gpl-3.0-or-later = @gnu general public licen[sc]e .{0,60}either version 3 of the licen[sc]e or
lgpl-2.0 = @gnu library general public licen[sc]e (?:version|v) ?2
lgpl-2.1 = @gnu lesser general public licen[sc]e (?:version|v) ?2 1
lgpl-3.0 = @gnu lesser general public licen[sc]e (?:version|v) ?3
agpl-3.0 = @gnu affero general public licen[sc]e (?:version|v) ?3
gfdl-1.1 = @gnu free documentation licen[sc]e version 1 1
gfdl-1.2 = @gnu free documentation licen[sc]e version 1 2
gfdl-1.3 = @gnu free documentation licen[sc]e version 1 3
mpl-1.0 = @mozilla public licen[sc]e (?:version|v) ?1 0
mpl-1.1 = @mozilla public licen[sc]e (?:version|v) ?1 1
mpl-2.0 = @mozilla public licen[sc]e (?:version|v) ?2(?: 0)?
mpl-2.0 = @mozilla org mpl 2 0
epl-1.0 = @eclipse public licen[sc]e (?:version |v ?)?1 0
epl-2.0 = @eclipse public licen[sc]e (?:version |v ?)?2 0
edl-1.0 = @eclipse distribution licen[sc]e (?:version |v ?)?1 0
bsd-4-clause = all advertising materials mentioning features or use of this software must display the following @acknowledgement
bsd-2-clause = @redistribution and use in source and binary forms with or without modification are permitted
bsd-3-clause = neither the name of .{1,60} may be used to @endorse or promote products
boost-1.0 = @boost software licen[sc]e version 1 0
zlib = altered source versions must be plainly marked as such and must not be @misrepresented as being the original
unlicense = free and @unencumbered software released into the public domain
wtfpl = do what the fuck you want to @public licen[sc]e
cc0-1.0 = @cc0 1 0
cc0-1.0 = @creativecommons org publicdomain zero 1 0
cc-by-1.0 = @cc by 1 0
cc-by-2.0 = @cc by 2 0
cc-by-2.5 = @cc by 2 5
cc-by-3.0 = @cc by 3 0
cc-by-4.0 = @cc by 4 0
cc-by-sa-2.0 = @cc by sa 2 0
cc-by-sa-2.5 = @cc by sa 2 5
cc-by-sa-3.0 = @cc by sa 3 0
cc-by-sa-4.0 = @cc by sa 4 0
cc-by-nd-3.0 = @cc by nd 3 0
cc-by-nd-4.0 = @cc by nd 4 0
cc-by-nc-2.0 = @cc by nc 2 0
cc-by-nc-3.0 = @cc by nc 3 0
cc-by-nc-4.0 = @cc by nc 4 0
cc-by-nc-sa-3.0 = @cc by nc sa 3 0
cc-by-nc-sa-4.0 = @cc by nc sa 4 0
cc-by-nc-nd-3.0 = @cc by nc nd 3 0
cc-by-nc-nd-4.0 = @cc by nc nd 4 0
cc-by-3.0 = @creativecommons org licenses by 3 0
cc-by-4.0 = @creativecommons org licenses by 4 0
cc-by-sa-3.0 = @creativecommons org licenses by sa 3 0
cc-by-sa-4.0 = @creativecommons org licenses by sa 4 0
cc-by-nc-4.0 = @creativecommons org licenses by nc 4 0
cc-by-nd-4.0 = @creativecommons org licenses by nd 4 0
cc-by-nc-sa-4.0 = @creativecommons org licenses by nc sa 4 0
cc-by-nc-nd-4.0 = @creativecommons org licenses by nc nd 4 0
cc-by-4.0 = @creative commons attribution 4 0
cc-by-sa-4.0 = @creative commons attribution share ?alike 4 0
cc-by-nc-4.0 = @creative commons attribution non ?commercial 4 0
cc-by-nd-4.0 = @creative commons attribution no ?deriv(?:ative)?s 4 0
cc-by-sa-3.0 = @creative commons attribution share ?alike 3 0
cc-by-3.0 = @creative commons attribution 3 0
artistic-1.0 = @artistic licen[sc]e 1 0
artistic-2.0 = @artistic licen[sc]e 2 0
osl-3.0 = @open software licen[sc]e (?:version |v ?)?3 0
afl-3.0 = @academic free licen[sc]e (?:version |v ?)?3 0
eupl-1.1 = @european union public licen[sc]e (?:version |v ?)?1 1
eupl-1.2 = @european union public licen[sc]e (?:version |v ?)?1 2
cddl-1.0 = @common development and distribution licen[sc]e (?:version |v ?)?1 0
cddl-1.1 = @common development and distribution licen[sc]e (?:version |v ?)?1 1
cpl-1.0 = @common public licen[sc]e (?:version |v ?)?1 0
ms-pl = @microsoft public licen[sc]e
ms-rl = @microsoft reciprocal licen[sc]e
ofl-1.0 = @sil open font licen[sc]e version 1 0
ofl-1.1 = @sil open font licen[sc]e version 1 1
odbl-1.0 = @open database licen[sc]e (?:version |v ?)?1 0
odc-by-1.0 = @open data commons attribution licen[sc]e
pddl-1.0 = @public domain dedication and licen[sc]e
postgresql = @postgresql licen[sc]e
python-2.0 = @python software foundation licen[sc]e version 2
ruby = the same terms as @ruby
perl = the same terms as @perl itself
llama-2 = @llama 2 community licen[sc]e
llama-3 = @llama 3 community licen[sc]e
openrail-m = @openrail m
busl-1.1 = @business source licen[sc]e 1 1
sspl-1.0 = @server side public licen[sc]e
elastic-2.0 = @elastic licen[sc]e 2 0
fsl-1.1 = @functional source licen[sc]e version 1 1
redis-source-available = @redis source available licen[sc]e
commons-clause = @commons clause licen[sc]e condition
polyform-noncommercial = @polyform noncommercial licen[sc]e
polyform-small-business = @polyform small business licen[sc]e
parity-7.0 = @parity public licen[sc]e 7 0
ncsa = @ncsa open source licen[sc]e
x11 = the name of the x @consortium shall not be used in advertising
hpnd = this software and its @documentation for any purpose and without fee
json = the software shall be used for good not @evil
beerware = you can buy me a @beer in return
openssl = this product includes software developed by the @openssl project
ssleay = this product includes @cryptographic software written by eric young
ijg = based in part on the work of the independent @jpeg group
php-3.0 = @php licen[sc]e version 3 0
php-3.01 = @php licen[sc]e version 3 01
zend-2.0 = @zend engine licen[sc]e version 2 0
ipl-1.0 = @ibm public licen[sc]e version 1 0
npl-1.1 = @netscape public licen[sc]e version 1 1
apsl-2.0 = @apple public source licen[sc]e version 2 0
rpl-1.5 = @reciprocal public licen[sc]e version 1 5
cpal-1.0 = common public @attribution licen[sc]e version 1 0
upl-1.0 = @universal permissive licen[sc]e version 1 0
mulan-psl-2.0 = @mulan permissive software licen[sc]e version 2
blueoak-1.0.0 = blue @oak model licen[sc]e 1 0 0
ecl-2.0 = @educational community licen[sc]e version 2 0
lppl-1.3c = @latex project public licen[sc]e version 1 3c
openldap-2.8 = @openldap public licen[sc]e version 2 8
nasa-1.3 = @nasa open source agreement version 1 3
cal-1.0 = @cryptographic autonomy licen[sc]e version 1 0
cern-ohl-p-2.0 = @cern ohl p 2 0
cern-ohl-s-2.0 = @cern ohl s 2 0
cern-ohl-w-2.0 = @cern ohl w 2 0
unicode-dfs = @unicode data files and software
cdla-permissive-1.0 = @cdla permissive 1 0
cdla-permissive-2.0 = @cdla permissive 2 0
cdla-sharing-1.0 = @cdla sharing 1 0
ogl-uk-3.0 = open @government licen[sc]e v3 0
etalab-2.0 = @etalab open licen[sc]e 2 0
dl-de-by-2.0 = @datenlizenz deutschland namensnennung version 2 0
dl-de-zero-2.0 = @datenlizenz deutschland zero version 2 0
gemma = @gemma terms of use
bigscience-rail = @bigscience rail licen[sc]e
creativeml-openrail-m = @creativeml open rail m
"""

# Names and short tags, without a version or a full sentence.
NAMES = """
mit = @mit licen[sc]e
mit = @mit licen[sc]ed
mit = spdx license identifier @mit
apache = @apache licen[sc]e
apache-2.0 = spdx license identifier @apache 2 0
apache = @apache software licen[sc]e
apache-2.0 = @asl 2 0
gpl = @gnu general public licen[sc]e
gpl = @gnu gpl
gpl-2.0 = @gplv2
gpl-3.0 = @gplv3
gpl-2.0 = @gpl (?:v|version )?2(?: 0)?
gpl-3.0 = @gpl (?:v|version )?3(?: 0)?
lgpl = @gnu lesser general public licen[sc]e
lgpl = @gnu lgpl
lgpl-2.1 = @lgplv2 1
lgpl-3.0 = @lgplv3
lgpl-2.1 = @lgpl 2 1
lgpl-3.0 = @lgpl 3 0
agpl = @gnu affero general public licen[sc]e
agpl-3.0 = @agplv3
agpl-3.0 = @agpl 3 0
gfdl = @gnu free documentation licen[sc]e
gfdl = @gfdl
mpl = @mozilla public licen[sc]e
mpl-1.1 = @mpl 1 1
mpl-2.0 = @mpl 2 0
epl = @eclipse public licen[sc]e
epl-1.0 = @epl 1 0
epl-2.0 = @epl 2 0
bsd-2-clause = @bsd 2 clause
bsd-3-clause = @bsd 3 clause
bsd-4-clause = @bsd 4 clause
bsd-2-clause = simplified @bsd licen[sc]e
bsd-3-clause = (?:new|modified|revised) @bsd licen[sc]e
bsd = @bsd licen[sc]e
bsd = @bsd style licen[sc]e
boost-1.0 = @boost software licen[sc]e
isc = @isc licen[sc]e
zlib = @zlib licen[sc]e
libpng = @libpng licen[sc]e
unlicense = the @unlicense
wtfpl = @wtfpl
cc0 = @cc0
cc-by-sa = @cc by sa
cc-by-nd = @cc by nd
cc-by-nc-sa = @cc by nc sa
cc-by-nc-nd = @cc by nc nd
cc-by = @cc by
cc-by = @creative commons attribution licen[sc]e
cc-by-sa = @creative commons attribution share ?alike
cc-by-nc = @creative commons attribution non ?commercial
cc-by-nd = @creative commons attribution no ?deriv(?:ative)?s
artistic = @artistic licen[sc]e
eupl = @eupl
cddl = @cddl
ofl = @sil open font licen[sc]e
odbl = @odbl
openrail = @openrail
psf = @psf licen[sc]e
zpl = @zope public licen[sc]e
cecill = @cecill
gpl-2.0-only = @gpl 2 0 only
gpl-2.0-or-later = @gpl 2 0 or later
gpl-3.0-only = @gpl 3 0 only
gpl-3.0-or-later = @gpl 3 0 or later
lgpl-2.1-or-later = @lgpl 2 1 or later
lgpl-3.0-or-later = @lgpl 3 0 or later
agpl-3.0-or-later = @agpl 3 0 or later
classpath-exception = @classpath exception
bsd-1-clause = @bsd 1 clause
bsd-3-clause-clear = the clear @bsd licen[sc]e
beerware = @beerware
sleepycat = @sleepycat licen[sc]e
vim = @vim licen[sc]e
php = @php licen[sc]e
curl = @curl licen[sc]e
x11 = @x11 licen[sc]e
w3c = @w3c software notice and licen[sc]e
freetype = @freetype licen[sc]e
libtiff = @libtiff licen[sc]e
ntp = @ntp licen[sc]e
tcl = @tcl tk licen[sc]e
watcom = @watcom public licen[sc]e
solderpad = @solderpad hardware licen[sc]e
hippocratic = @hippocratic licen[sc]e
"""

# Words that speak of a licence without saying which.
MENTIONS = """
creative-commons = @creative commons
public-domain = in the @public domain
public-domain = dedicated to the @public domain
proprietary = all rights @reserved
proprietary = @proprietary and confidential
proprietary = unauthorized @copying of this file
commercial = @commercial licen[sc]e
open-source = @opensource org licenses
non-commercial = for non @commercial use only
non-commercial = for @noncommercial use only
"""

TIERS = {1: NOTICES, 2: NAMES, 3: MENTIONS}
