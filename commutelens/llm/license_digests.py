"""Digests of complete licence texts.

Each entry has the SPDX identifier, the length and the SHA-256 digest of a text's
canonical form, as :func:`commutelens.llm.licenses.license_forms` makes them.
Licences have several entries: with and without their title, "all rights
reserved", numbered lists, or the appendix on how to apply them. The text of a
GNU licence does not say whether later versions may be chosen; it counts as "only".
"""

TEXTS = [
    ("0BSD", 493, "77b1bc856906ee65a4b9c4619c25f80d11570e5b3013a1ad8d2ccaf8e944247a"),
    ("0BSD", 497, "d4bf2c934f3e2ff1fb20404e915cc3b511debebc084fa843d8850580c11ddd0a"),
    ("0BSD", 506, "65e054c48470d8c7963513255a3fad0bbdbedaf68ec41fc4046166f01e476f1b"),
    ("0BSD", 510, "65e962bdf80558f2076cda1b1dd0a439f319174c28777f9113508b7ad126f639"),
    ("0BSD", 510, "70a2c172f70142677505494f0c73cfc45f32bb3430c3cfe04db8c15b4bc03864"),
    ("0BSD", 513, "9fbc6dbb983e7fecf38750e30649356a6906d4ce4f18b831a0803303a6d080ee"),
    ("0BSD", 514, "5d11a86092746a0286e0d7490fb39072880a8cb8d677f3325ea82ee25e6b9eac"),
    ("0BSD", 514, "d9b8523c612d03bbcf8a1946250fdb492a9ae81a5d49b148ee38f13d624ffb5b"),
    ("0BSD", 520, "ed3e9e085c485c1b1eae9ca90aaec563a6fb20ff0e2f6c4a5761077d1bf3c3e2"),
    ("0BSD", 523, "0627f0d5ad5b000429d2319680bf8eb7dee31e69945562dd5755ba8098b53eea"),
    ("0BSD", 523, "d1b4ab9e540d840af65ecb016d6b1d2b6fe6c3c473e48fed2ef04a414bd82300"),
    ("0BSD", 524, "47f419de4d6155feea732f7ede78a15b59b450aa5b4d680693f3e45daa39e6f0"),
    ("0BSD", 527, "4db1a5ca6f54d4c02ebcda42ca88fa2d96a356dffcb98f75932473f3496f7eda"),
    ("0BSD", 527, "e260f111d8b5dd4c76b88c836f7cfd922b47a7b18df467aaf84944527721dc31"),
    ("0BSD", 530, "3c29f17a612e38aaf3606f34bf241ccc65542b4d87bd360f50f25eb509253d8d"),
    ("0BSD", 530, "5004a4ac48db6ffa7c04c0627446e03c4139696160588e7a7595351cb1035c9a"),
    ("0BSD", 533, "eba6ae4f60070dce4b3ecdaebfed615f9a5b8dda964d55af4521ad59e4ae9bcf"),
    ("0BSD", 537, "bc8e4a010d3446e75e48867ad9ebf6018e35a8428dc78760399f6d5db13ba301"),
    ("0BSD", 540, "21b39468bac120fe1419156391a37f90c57d2b18f38834a6eb9ed212af85badc"),
    ("Apache-2.0", 7413, "d96d1bbb9b078dbed4d082b369a58e6e497b0b3c15db80f1c233a6346400d815"),
    ("Apache-2.0", 7436, "9385e77162734bf297f30f924cb02e25e9b96adc73405f38cf55279760020177"),
    ("Apache-2.0", 8281, "616beafc01d122b7fa90c42ab6fb5928871fd932cf7d4f8acfd9393299e0e712"),
    ("Apache-2.0", 8314, "ebfb9839bd55fb97095d377ca4adb8514fee4dd44a98ccbe2a8b430b3fe605f5"),
    ("Artistic-1.0-Perl", 4841, "9fd8d21ece99ac1f8e5cbedee15cb350cd9a5c20a2afd11c18ea2424b49b328a"),
    ("BSD-2-Clause", 1008, "9969f56fc6989720698095bb1fb403fb3fe128a62226c97b8aca5fe21968187e"),
    ("BSD-2-Clause", 1010, "f41c4c4398c8e4d11ce39b9400245327623334f08c5e1c097c3d37c9aacbe73d"),
    ("BSD-2-Clause", 1018, "10cbfe745c9f12eebd12b198a4ab86539950caafbcd060e16cbe1bf74b306e06"),
    ("BSD-2-Clause", 1018, "2a300ae686cd1083e21976053b7d6b2f8370352e68a9aac3b70224b1b6725466"),
    ("BSD-2-Clause", 1020, "ccff0903d64986e04b111bbfd5e37105aea900b28c7310d17ea2681db93f58b9"),
    ("BSD-2-Clause", 1020, "d8298a24386db2c71e7c6700040b792c35b4cef090df668c20218c2c8cc2ce27"),
    ("BSD-2-Clause", 1021, "cda6aa535b8176f87d2caf4656fe2e12adc77468c43fda07f6287354e7a7c6c6"),
    ("BSD-2-Clause", 1023, "905a7078bfaf8f9d91727f888707ee9131b0b51f1227e1662d202678a66befe9"),
    ("BSD-2-Clause", 1025, "27d7cce545e9caa46a20d1b59666ea8ff6e1475b32c2dd3e9c8b81dbadc877be"),
    ("BSD-2-Clause", 1025, "b9c6b67126525bfe45674f90030b9ed91ce43d7363fe2384afb9b5bed8b9175d"),
    ("BSD-2-Clause", 1027, "8177fea8725d0c40600880bcbb4f1d69d8d2d87829f69b691ba26ef8cdc022eb"),
    ("BSD-2-Clause", 1027, "8d15f75727d9fd2ea26dd62397ec802f776768d2f3ff147d49ded7d3654c1a88"),
    ("BSD-2-Clause", 1028, "65006b7fcc0b880cb2ea3a610d84e0779c1e5242e00216ac371cd1b7853b18b2"),
    ("BSD-2-Clause", 1028, "8cbacf9174dae4fe6f083646ef7f4435e32de18dfca1b6ada000e6a0914fed5a"),
    ("BSD-2-Clause", 1030, "05ca9cfe40e91604f0b3e26389205dfc33ac610fbfac38f25b3757c275e49c49"),
    ("BSD-2-Clause", 1030, "3339f5d25bfc3671d4b76ae24e4d006df9a8ccb0181cb45b9e402c9f91a9a6fc"),
    ("BSD-2-Clause", 1035, "152744c42c51027144f7506b35e3c51a60a6b82f8536f072da7cf8929fa7a355"),
    ("BSD-2-Clause", 1035, "752dde982c8a5acc42eca8f3c74f78b150b155103953f7cf41498e5207413aa7"),
    ("BSD-2-Clause", 1035, "7d9f763b55d3abcd4caae5bb8167efc44b4a5166194e8057355065228c9ab4cf"),
    ("BSD-2-Clause", 1035, "9ac38cc0f73d9e0b638327bec45d9718342e9174e21844af51b3429180e17ff9"),
    ("BSD-2-Clause", 1035, "c942970d6258d26a6a3a511a8166b87a84f82014bed609b2fa86d91747c4d7e7"),
    ("BSD-2-Clause", 1035, "fa602084b2f4c1effb0e7473b4f67bdc357da2abd2cf57141dd7b9c08ba4765f"),
    ("BSD-2-Clause", 1037, "17bd593bd5df047e073221463f5ef1a4c36370681466249e952f2afbb7a73425"),
    ("BSD-2-Clause", 1037, "364be20b016385412e0c75e4f5fcdece48e75301aafd220ae05e03c85c867348"),
    ("BSD-2-Clause", 1037, "47e0c430a93cc5fdfb9e88622786b5558bc0bd1179c3c823d9212e595fde69af"),
    ("BSD-2-Clause", 1037, "53e07d2bb44d22726315bf2912aa55cde5a3d3b7507a10c632228b6d1449bc76"),
    ("BSD-2-Clause", 1037, "5b31fd7c935210a08b1f836f7917a036b037533e8d65f9992069ccd871c58c4f"),
    ("BSD-2-Clause", 1037, "a9bfbddfc0e9deb00ec89f027af2a4d80e1f6b152389220e69bc8a821e653f74"),
    ("BSD-2-Clause", 1038, "0817e3423d9bd73166738ddaf92f241af177674e4ee4d07dccb27431a7e540cf"),
    ("BSD-2-Clause", 1038, "c69c1d86d7e6d6089be318540478764ccb4ac5acd733556131db219cc0a38ab5"),
    ("BSD-2-Clause", 1040, "9e5ac926aa4521e29cc9ee5740c77c9e39b9eeff5ca1669b4cba96bfaf4a8142"),
    ("BSD-2-Clause", 1040, "cdbabc4729402da3b77f0610688f3aba5172663ed7710a40fc2738324ce77104"),
    ("BSD-2-Clause", 1042, "40b20ace6f7e57bdea82392b4aa3ad161a90b207c081b0fdaebba071ab8f657d"),
    ("BSD-2-Clause", 1042, "5a21a61917a023ce94ce06b9040588d16b669f1a8e2348f2cf553b64c551b7a7"),
    ("BSD-2-Clause", 1044, "567416493b505c122f8e99a659ce419b4e811ada159f2ec9ded0b7e4f1b0c9a1"),
    ("BSD-2-Clause", 1044, "80a0f85634fa0d4d387716f2bcee3b98b4640854e48e63b4b7f7e8ac907ce3f8"),
    ("BSD-2-Clause", 1045, "155fae0a9f8481801efbc6311a1ba30d7e7d1d81c77d1d8f1ea3cee8aec6e7a9"),
    ("BSD-2-Clause", 1045, "1b597d213c87ab4a2216424cd7f5c5d74165b5c84be5c79034c9066846feb60a"),
    ("BSD-2-Clause", 1045, "253d94789786bf8e255ecaf996ce957d6f76fb62e5d8c5a0e1d8ccbff6f967b7"),
    ("BSD-2-Clause", 1045, "3b8fb3d55c1de222fdbf7be45ee3ee85eea6ad18ac4b8d0519f6c01eb0e0072e"),
    ("BSD-2-Clause", 1045, "6110187aab6c029671e016d4fce0e9703a1f0ac0657a0a70e184100a17e9368a"),
    ("BSD-2-Clause", 1045, "eaa3ca5ddf7ff19441afa2ce9ab0bce8c3e203bff33cee8ca5db7534c61fad15"),
    ("BSD-2-Clause", 1047, "0534b399cbf35faa2d9f457fe07055d000e7a84faa41d5ad3f2bb14ee924e2d8"),
    ("BSD-2-Clause", 1047, "35a059d97c921fb3aa091d16501930af4966b50221b4359fc19bf4c316b38b10"),
    ("BSD-2-Clause", 1047, "782807ff4356ea5705323cdf5b37c0b33de8c3e908b7a0f3762665b785281e65"),
    ("BSD-2-Clause", 1047, "b541348ad6cc208a255ff66c43f6de32ad6ca960707acadb2d5e14a2529bf845"),
    ("BSD-2-Clause", 1047, "bbce69f7eaf9203726d4d7731876f8b148ebcbbb0aa9c30bc72635d60a006b1a"),
    ("BSD-2-Clause", 1047, "fd68d4851d1913d75a43e8ff6cebfc8fc7355b10a581e8bcd771b5a9c02759c1"),
    ("BSD-2-Clause", 1048, "2a3bf48a8877516eef16b6ea0077e2a1b2b1efac3a3afc459dd19302a009f228"),
    ("BSD-2-Clause", 1050, "81c43e5dcfaf42429ce19e1877bd72e09ecfd84053d25bea5f38eff400a4831f"),
    ("BSD-2-Clause", 1052, "2435a1587150f5f453537385506ef505a9cff8f1e68f531ac3af09207d277332"),
    ("BSD-2-Clause", 1052, "7f229f573efefc3912e642ce03e47eb5a07e8fd68cf2add20d2a15c6930a059d"),
    ("BSD-2-Clause", 1052, "a19a98396d34016e1e7ee3549b912acc75f8f06f4abcc7d1e4af2738da74d607"),
    ("BSD-2-Clause", 1054, "494491d301954c824bd97ea21937abe212f880ccce8b273ffec12c22df9b57df"),
    ("BSD-2-Clause", 1054, "6d92105d5d0c2adb6c67d71b2015badde4bd1cde79f4843b85f945c4a9d789cb"),
    ("BSD-2-Clause", 1054, "9e76fff84faaf7fe5945f3153ab60ba6eca5609a38e4b259b1386976f7e1b73d"),
    ("BSD-2-Clause", 1055, "56856c676011f0aa8d27cf968709738e129fb76f83e825a1bd7f9b260e3dcb59"),
    ("BSD-2-Clause", 1055, "78320a1e039a24891c96c124342550e5ffd5104f144f2b4c7a802b92245a1aab"),
    ("BSD-2-Clause", 1057, "323400d5c9c823b5d628d4c0232c7cb99871f57bc5c31a48020d906b94346c33"),
    ("BSD-2-Clause", 1057, "baa2b0d026c9daa5275399a14bf6a64b474f93d9b47fb5fbd83d9d0bbf68aa57"),
    ("BSD-2-Clause", 1062, "7962e79c4eb38d7248dd4ff8cd4650ad41574530b3bda3a39cbb0070b4494043"),
    ("BSD-2-Clause", 1064, "ded4660374a5088e37e03ae8a1f11c95b039080e531b0ba168083a1e787333ec"),
    ("BSD-3-Clause", 1164, "c422aae6b25ce90a4caa614a5406dc13c2db90950af792d1d4148fb1cb98ca42"),
    ("BSD-3-Clause", 1167, "c555aa3ead502d081e1e03e6f706687664ee9b7fa8c895f024d3d616c114da5b"),
    ("BSD-3-Clause", 1174, "38899411f19cc0ab4976b8279af8acf1ccc347a9a122505e599312ea4c49307e"),
    ("BSD-3-Clause", 1174, "8521d3fa83f087fc1aa841d9bebcfec495663988c60884a1ef5dec3f54adbaed"),
    ("BSD-3-Clause", 1177, "02c6b5a97d9f92d74ef476e4e6cd8012624716632e2402013f5b1b79ed1f4b2e"),
    ("BSD-3-Clause", 1177, "5dd0c2efea9070aeba9fe38d9e9e4b3a967114dd1f1f3a6c0ba3bba7d1366ee6"),
    ("BSD-3-Clause", 1177, "8ddc6d15c1ad8f2e3f1207a8a0f3d517eec2438228913fb1b217c58cb41cf893"),
    ("BSD-3-Clause", 1177, "d70096920dbd5bc701ec45f182e2896c8e8e905477014f5ee95cd7053d17f917"),
    ("BSD-3-Clause", 1180, "1b98ba42d076f317d41ac69fd5a959c8092b2b662930d44f117149521dfc1a8e"),
    ("BSD-3-Clause", 1180, "71097f44b9e3aa7d88aefaeefb96432eb2b76030941d5f62368eb9c895f1bd99"),
    ("BSD-3-Clause", 1181, "4389ee3a7c671516219681b0aa303bc72df2579f8cc4abbb98e85fc97927a11a"),
    ("BSD-3-Clause", 1181, "c8c893cd008d09233eb81552e0574199a363f35ac9a87036a69bbb90f14eac37"),
    ("BSD-3-Clause", 1182, "484e3340dee46ec1873e19e02a1fd3687ec98959c8da11e99ce496e0f90c4bfc"),
    ("BSD-3-Clause", 1184, "0604e948d131ce194cedfe4d062ca25cf13fa9907b921045b42d5753458c205a"),
    ("BSD-3-Clause", 1184, "120f7c093ae27bd4eabd350b65bf6fb2ba3a9da2987f8520616974c1f7e35f7c"),
    ("BSD-3-Clause", 1184, "966b014d7e4b2905d8adfdc054d08b4d22cce17e1898e04c40532be30023f5e1"),
    ("BSD-3-Clause", 1185, "4490f2e66be832783512c9bfd9ca2a69feaddd1bddca04c089ddc8a60dbaef6d"),
    ("BSD-3-Clause", 1187, "4bb8a7c9be019ca42ea5eaba0fc0ec23d32313b0eadfcf781c6798b51409b399"),
    ("BSD-3-Clause", 1191, "63706d8b470058cd880c3abdfed2bddd8212c219ef7e2c635867611b1957b9b6"),
    ("BSD-3-Clause", 1191, "e42cf6551c6fdabf77c8337fc2fdc536b50ed66f75a1bf6400dbedc5f77043e1"),
    ("BSD-3-Clause", 1191, "e83efb81650c402b01c31752808693d734295e7cbb79f641e92791e7cf39d920"),
    ("BSD-3-Clause", 1191, "f9317eaef04832addadaf44ba7326e0e5543929498bc844828553536550ecb8d"),
    ("BSD-3-Clause", 1191, "fc05f27dfecdd5e492f04dfd3021b99f5ab9a51a053b2998b8e81293b539ccf6"),
    ("BSD-3-Clause", 1194, "050a93a67036404df6eb411a2c37181b22779e2d087daa795db46289d96620e6"),
    ("BSD-3-Clause", 1194, "0fa7871658ee8923f8d617600c7c7afcae1e9a8c1c9971afaeef2ad3f5cdccc1"),
    ("BSD-3-Clause", 1194, "41c29a57ded9243208a5c6d62f2db35017ea7887644b165b62c1b0cd9ffe169e"),
    ("BSD-3-Clause", 1194, "93acaa23416ab7206ea5313a821e8ba8572ad8cdd70342519815f0d9d21223c7"),
    ("BSD-3-Clause", 1194, "95d734e490371098a82810933955b1d86011c95c697bfdcefeb8372b1ea31afb"),
    ("BSD-3-Clause", 1194, "c1c58af702523c212c69ab789d07bad0e8cc6ae5e4a39e8f1a1bd10b7baf7efb"),
    ("BSD-3-Clause", 1194, "c2879cf062781b31a18e81f3a41d920ba7f356cd0626e2808522fb06ad33bb7a"),
    ("BSD-3-Clause", 1194, "d991ad2fd6999fc96e68cb759b1fbffa5df3305078f53ed165914ad3fd01691f"),
    ("BSD-3-Clause", 1194, "f7d92f8cc374468173eb94b132cb23821db16e7ac8cf2cc05851ea14fcbf1b35"),
    ("BSD-3-Clause", 1197, "3654c3d0fb3a60c47dafa9d8528df90b33f7b2745e096d370deab26fe89c97b9"),
    ("BSD-3-Clause", 1197, "3883311a525460507d6cd1581b36cbc963a9f8a8ff10e435d021c6c5bd8b36e9"),
    ("BSD-3-Clause", 1197, "45971726a59568c54f3cdb0d1ca8e56ec3ec03387184079f5322af0cc5236638"),
    ("BSD-3-Clause", 1197, "8c0c9f6f504ae9f927352688999b23efae69583303aacb64c92d73f74cbdcc00"),
    ("BSD-3-Clause", 1198, "2b1eedc0bea8144e6428918f8b84f17a76d621f04d7513d802114b60fc5348a4"),
    ("BSD-3-Clause", 1198, "8bc0f6e3cfb7503ea3d4db03a33ca3bec541777d2efa923dbae4564e1179640a"),
    ("BSD-3-Clause", 1199, "2f5d7d9e72884fd13aaa304d7bd0fc99628cf327e74ac4c617dac8a7cfd02d24"),
    ("BSD-3-Clause", 1199, "98253a0b0059fa0b9439eb5e9f42ad1adc1172c172d3a879694132a8a59c307b"),
    ("BSD-3-Clause", 1201, "06ac07fff5e84197a867c6229252ee03e226b4a6c977663ecdc3617d80241143"),
    ("BSD-3-Clause", 1201, "5d6aaac91924c777227a4c7eb2211d21d022572d94a0ce0a0a861e8bdb3715d2"),
    ("BSD-3-Clause", 1201, "9520211924a4e6ee6540cc1608dfdd1bdf0f92a36bc01075780f60c191997576"),
    ("BSD-3-Clause", 1201, "9a0cfd56f39cc3cdadaaf962a56cc5971b99c7cd42c01ae66d192a4bcc20bf96"),
    ("BSD-3-Clause", 1201, "c0b6fc2348c31a379ea369316d0d6d487ee6a0a14f6af93b95f2ab34dba33571"),
    ("BSD-3-Clause", 1201, "d00e568cd7c182ca14ef0b0ddaa012a3e7a126a13c8fef27462af42d1057ea54"),
    ("BSD-3-Clause", 1202, "793a4e41f561aa3fccbf9dc78c83524389f6a97fb362159ec1475cd3cef62bc2"),
    ("BSD-3-Clause", 1202, "992025ff97d948e4baadde2acce3afaa9c04ca66f28d97c26360a970f545765b"),
    ("BSD-3-Clause", 1204, "38629eb309c03a66973d5e9c5dbe1cc924ca070b5086d82bc7f78bcae6aaebeb"),
    ("BSD-3-Clause", 1204, "4f6d6d9b7cf3ffcc4a836e4a2278554426be5dd6fb75f83453738515ebefbc4c"),
    ("BSD-3-Clause", 1204, "6aaec843898425e5026cedadbaf6b65540f76be655804647b8303cf1b62759e4"),
    ("BSD-3-Clause", 1204, "aa51c0f9ba510bd6950f65de12559c6de9d03f61d9f0bcbef3ae75d026cfee76"),
    ("BSD-3-Clause", 1204, "cd0dcdd6f7009a1ffad4a1d6953a38301828c172b7340d1fd1160d945ea18dc8"),
    ("BSD-3-Clause", 1204, "ec5a31be2a9abcc1557bde8b68cc124418848598e15fc24d392f0a35487b2cb0"),
    ("BSD-3-Clause", 1207, "49f71c3f55d45f84e66af3a58d1a0e698b1b5724c831c0a17f60b78b8e7c953a"),
    ("BSD-3-Clause", 1207, "a44932563257d75b732fd2e1972292fb84e4c6c5be6f15b6af4bcbe3cd90fac4"),
    ("BSD-3-Clause", 1208, "32c9f2e2b492dd1e57dd87d19b7973a3f1c28cbecf12e58b0d26377376582d93"),
    ("BSD-3-Clause", 1209, "0d9e364fb098711b98cd964229ef518ab668c4d27636d968e9bfa5fc713a0be8"),
    ("BSD-3-Clause", 1211, "24ce3c38a6e16ae5a0e24e59d6de58964a505d7c021dd0a6d1a2b1087f970159"),
    ("BSD-3-Clause", 1211, "fe1e9a049796b888f6523fdf7872fd28404921ec6e9d8dc26ccf9f39f99cf786"),
    ("BSD-3-Clause", 1212, "054c39cddf1c1f7312d1479a807648644d145b7ed1eee5639a9273fcd9230907"),
    ("BSD-3-Clause", 1214, "2dfe119f9c61f9fa07a76eb0a76cf64d3da4b5b2385261e0ee99d027f20eedda"),
    ("BSL-1.0", 1037, "80d1e6f82faadf096239e5145c8537f28243e8f8a3a62704afffb3e5c78c33ec"),
    ("BSL-1.0", 1080, "5604262e21735aab9f9df39d6a369d21de4cc146168b29d766824bf356afd6fa"),
    ("BlueOak-1.0.0", 1216, "f945d6466059dc8a92a6243d4d44c8ad587378f21ea3def8eaa994251ed28bb5"),
    ("CC-BY-SA-4.0", 14629, "28ec47dbe30aa0a0adb0ec5512914c7120d37fb2205400db3a61437f977d1009"),
    ("CC0-1.0", 5605, "a1c5451395262a9c57097cf8ed1be6259bce24f74691c20b350916c920658336"),
    ("GFDL-1.2-only", 16262, "67570d5e542916b210c720704940289a3ad8f8430e258ada9811241fe21bc9e0"),
    ("GFDL-1.3-only", 18274, "f284d5637b29cbb721bb010f9fde5c06440055d374ab2844728419b746c7eda0"),
    ("GPL-1.0-only", 7749, "2d0b861b33a1d581b74271a26db2b978db9ec6c0ae3ea9ca74c729c52a16f264"),
    ("GPL-1.0-only", 7772, "a73a739af4b617d1dc657716712e3bd7fa7003c09a376b71137d53aec1fe9ecb"),
    ("GPL-1.0-only", 9696, "97e2e18ddef7da8eefe6c42c3de41e74c17f6e4504713f72a2a222da2e690cda"),
    ("GPL-2.0-only", 11930, "bb2237ef969b5e102b1046f9db988190196cc05dc101cb17a1f47e16f1d66bf4"),
    ("GPL-2.0-only", 11953, "1ab80a8b37423be1b514bbba1a274f447e9d2140b81c6d238a067c2eecee55de"),
    ("GPL-2.0-only", 11953, "95562280090a43bfa634e78c90dacf0cc69441392ae9f96a99b54fb09be8f167"),
    ("GPL-2.0-only", 11976, "06ae172741670a13d03f75dac467657992ce40f34592685ea43ea9d165625e1d"),
    ("GPL-2.0-only", 14112, "deeb5d1b41b86772925408f9ce121e65fdfc05707420e59e409b6032860d2c18"),
    ("GPL-2.0-only", 14139, "2578b1588d9ad15bcf0dcf860705545db0967363b43d6141f4ab2b41d6375277"),
    ("GPL-3.0-only", 25694, "72fca645c94431e154395f501a1baac31bd10ea93bcb25e0c2f44268a41bfa90"),
    ("GPL-3.0-only", 25717, "92fa8443b3b5938a44aefdf52c5ba29fbc99aadf566e74735eb2c4642e2bb871"),
    ("GPL-3.0-only", 27712, "b7debcd40839cfbfd39c330c805f53a4e7be56355ed3bada5ed083ad75f8bf48"),
    ("ISC", 568, "2ca2d1ff4c9cab1849313ddab628dd0788dbfa472a7dd51d27c021daa6aa3d2e"),
    ("ISC", 571, "36b09a261020ef646c83711df7c609ad112bd940d652fe87fa8782c5de7202dd"),
    ("ISC", 578, "8759e3c5265b221d0eb463b4772950a174e1db487da5105b1b66fe2b04465416"),
    ("ISC", 581, "29a4d79b63661435edd3df9dde5d942f71f3202a0261cd876a1db30d05085ed4"),
    ("ISC", 581, "8efb5e43337ca0c710e97d6cd0d0b397b02d61aeb5354337da3cf371ffa381d2"),
    ("ISC", 584, "ca526b1c265e286b30297b51df967c3c4870c655f41a7ff1c44fc5a4bba48e2a"),
    ("ISC", 584, "d87dbce53815e00ac600e0725715d4a82461f4f9f4f805dc36da3a53e9384aa8"),
    ("ISC", 585, "4fae7d69a64bb0cee52ee40fa8b8221317f7e54f9093bea32e8f7947acc6ad26"),
    ("ISC", 587, "abff9dfb08e64af08164b6e83ec385ac91342a6fb73448aea0e049a53d19a0a2"),
    ("ISC", 588, "27205697f43b61ef22bd16b706987333dde04b88d48058e356fc57a40542bcf3"),
    ("ISC", 588, "3c09e323e5eea65f43a13a4155aaea3cbb1db39ae3c09180a57c02e28bc8d51b"),
    ("ISC", 594, "0692a53d41c938e252d55e03f60a0e054e827d8f79a434bbfbaca8dc5e15bebd"),
    ("ISC", 595, "54e169dd320e56e4c64a20d722a5f29e5d64547592d4a44f37f88b703ab858b1"),
    ("ISC", 595, "6cd879237845870aaeceaf6723d3ec80030446f3f214a9a41196dc3189dd0abe"),
    ("ISC", 595, "b395af73ccd702169de470e0a407516195bd0b887fa3a52e1c87d75d88f0de6e"),
    ("ISC", 597, "03e8feafbe62b00419d303222e3d7f40ea6d238c1509361b59f68e770f085a24"),
    ("ISC", 597, "86e3b0f51336092f66c6f7eccbf949a0adc4e9b99912cb3915a8da5330b4a82b"),
    ("ISC", 598, "128ff3e54f3c607019fb440f99168ecad5335e33a38a7042d9a869b6bb5d2c12"),
    ("ISC", 598, "53e9b0be7850b0230edb91305ea300f802631391bdd73b824eb5c44cda3ee594"),
    ("ISC", 598, "9a383aaa11ee386fdabf2bbdf52c460f61bedc022479ca17f382c191dffca8ec"),
    ("ISC", 598, "d9029491377dcc1900ac0d88845dc54b77b352c5db8a4ddd045cfa2417318de1"),
    ("ISC", 598, "f15eacb004ea37c01679a81d980f19d484d91c1bf8db0a68e6e9a6213becc8a6"),
    ("ISC", 600, "d1e9fd67bb86796fad27440225eb199940af977af50263c21fcdaf0d54710c93"),
    ("ISC", 601, "35916c424735bee84f993dea8fd5019f3cce7bc3aa82d8925ff0e43f1d6e1fef"),
    ("ISC", 601, "7f1d70a63f61c376f0662621293a7f9c1a8542714e5e3bbfeda4d7e60ad33a74"),
    ("ISC", 601, "9e9e19f643318dbf4ee32f8b9889b71ccef4c6ca82158baa97791eb9e5c4a9b4"),
    ("ISC", 604, "1d1164fc681fe62f7d1b628b8f58f4f9618c2a057731e94b68d04185e80bdd30"),
    ("ISC", 604, "bbcf0ee4e3fe1d1a5d46a7c2c32fb924fe223f4fc15499d550a63e2c2ba4cad6"),
    ("ISC", 605, "1c2c8669be8a50aca16617b7285d19025c0b4f94bb76d396643d811385986109"),
    ("ISC", 608, "1464e605b5697ce3aff6ff1fd945754c9963d8addf1ca16bfdb1f93d58a21246"),
    ("ISC", 608, "f757a9da31b12ec60c3785f71e64328cc4829957b7fe2210102e0c097eaa74c6"),
    ("ISC", 611, "572acc75832140c9a944536ecd3ae4b0e737c97a903b4f1360fd507f506dad9c"),
    ("ISC", 611, "6a21f2f7136dc24bd1893c1b2a2ff760c37f989c27595cb535c045cc17d8956b"),
    ("ISC", 611, "7ee5f33853c628125f31bc611f2e50d6019bff340e839e570aac52d35e1424a7"),
    ("ISC", 611, "df44bfa09dacf909eaa61080744e9e0c68413e7d1c5baf83aade3c7a6720d181"),
    ("ISC", 614, "427eabec170a81da2bafacffb329b3a8a34bce62713f17b8934f27ec64fc28cc"),
    ("ISC", 614, "4fc4a6221448449c9c6d123535d2756ea41431df754c8e697e259fca6c4bd955"),
    ("ISC", 614, "57b664fa9a9b1fef4ece8b6aa078a6c31bc892ac6363a789a4388ceb1dc8d494"),
    ("ISC", 614, "e3de78df00149dcafaff00f701f771ba92145039080da0934b2c48c6b783b4c9"),
    ("ISC", 614, "ea51e40bc6c3603ac0fe28c94ccb18a1d288b5449133b4206b75c97cbd44ab2c"),
    ("ISC", 617, "4b5ed9f574da53c3fbc92a630055e06c2479d596d0e3783bbdd14eee160ee765"),
    ("ISC", 617, "f8ffbcead103ce261fc3a19d43445bba5c1b37695ce451eae399996a9fb074af"),
    ("ISC", 621, "92616f26fb68ecfcc5bac64a16b62f26f50fd47e3f86014012629b775dea6417"),
    ("ISC", 624, "2f0905816ea32eeb3c7d29e5914d4b61eac8615e7232ac60c89e92d08f8c7d82"),
    ("ISC", 624, "bb1e7c426248c09ff62f641665e80f4d8ac362296465a9b7b379abed7472a2d1"),
    ("ISC", 627, "432b0bcd01e9790021d9c7bf16edaaccea00f3f62ad023f5d3b6be0cb555760d"),
    ("LGPL-2.0-only", 18386, "7ebe58fb640d8f971060ca54da8df32c4b072010e48c17aa23c3ab479fd346ec"),
    ("LGPL-2.0-only", 18409, "812dd2e8cc561564b540ee32d00669494ec9196a43e23bfbaa4c8bf603d15a94"),
    ("LGPL-2.0-only", 19927, "1167ed1a609272e042f72b63b7b13298bee648723ab31616e2cf3c54a97b578e"),
    ("LGPL-2.1-only", 19274, "f7dfc822990bb1f0a081def9acd47c31755269159fde7677067d93ab4e18592d"),
    ("LGPL-2.1-only", 19297, "8fd156fcc0043db68b2d6a71f8a1f9efe16ad02258119255ef256f9693184145"),
    ("LGPL-2.1-only", 20813, "ef2ecd560604867c1b168aca3753279a15778b534f0aff4bfa1716674bb2ea77"),
    ("LGPL-3.0-only", 5874, "9da940a5cdd0ef8c6da67bf24cbe851115f32bfcb87aa56b7dec93a85f943e6d"),
    ("MIT", 825, "8f36a64317fceec98ec04cb491f273a4d012cef3de3b9c2ac7222dcd64bff278"),
    ("MIT", 828, "827e0aaee1e11c189f3e0bb945bfe60f3799297ae8df9ff089a0ab7c290559e4"),
    ("MIT", 835, "0f4f2a4cbe871d9f025e99d7709832203caef18cf56c3d94c888d0dd099c6597"),
    ("MIT", 838, "bdf3dff5f236bf84cb3f859e298023d4a9d957543455b06bf460a7d59fdd6311"),
    ("MIT", 838, "c5bc46af0753537adcb1c5b4902b9c87f07cd1c5dbb1ad8949dde33a5b1966f3"),
    ("MIT", 841, "be3ffa6edc6a9c10b7ebc9678d24c22c4ed688216c27f5d3b32e9f88b437f3b3"),
    ("MIT", 842, "7498116f1ad8756e933a9c65c9d57a4629a78221c8654a420cc2d6690c945dd2"),
    ("MIT", 845, "1c7ee7b5ad258c18ab65d73a6696ac28e17de795c71405198eebc22fea19d69f"),
    ("MIT", 845, "3f16ef94fdc7cbb4c6afdac5c2b97b0076f20fd46afe77c83e50e391813b4e5d"),
    ("MIT", 852, "0f856d6ad42c854110d48b082c1b38764d9d398a6459b5968310ec98aade7dc2"),
    ("MIT", 852, "5a17011ad156bf1ec0bf159c6465bd4a6d02d747eda2e27938ca0e41d065008a"),
    ("MIT", 852, "8c6d6694715f7a666c0173a5a814da1fab9b2aca2cd2442fa2ee34eed14af7c7"),
    ("MIT", 855, "376ed6552a0e56f372ef061ea8aaf94f28a39e72888b0d4de480d67ebb5c71ed"),
    ("MIT", 855, "88409709fb4edf28b7cfec5870d0c632c1beb74abb4e50a2ed0ffb8f31984fe2"),
    ("MIT", 855, "9689968a7a3f4439af879cc32f6065f90c5b26bb8ce0b443d52862bc572a0385"),
    ("MIT", 855, "a26b5d4a35dc12206c3b32ab28fa24294da4a6c6c614f2fad4a8b1a19ef11954"),
    ("MIT", 855, "a96d51e7532f6cf3f7dd72b12c56e7c23ef2892213801ef1f8a89c416560bbce"),
    ("MIT", 858, "bfdf827191fc79c2cb15e2f8659b96335927c9f355051abb1540f0bc9e2bc912"),
    ("MIT", 858, "ec2629de9bc2829b0984f4ba443fe1d181fbcc723451af9553e56c73ee4fc3b7"),
    ("MIT", 862, "3012e23b2fc2c07237063de838b9ebba030a51ff366376d623962b10b5c340eb"),
    ("MIT", 865, "478a99c67b0c7c7702bd553dcad31cd3db60364b6a2ceb35d50d47f34a606099"),
    ("MIT", 865, "c8145928a52f605a6fff36cbe0d77ee507be8b89760403738d30b39c38b80e08"),
    ("MIT", 868, "fe572e385eb9503f09cc18e38cf70dc117ae9163678b6545dd91aa7c1554594b"),
    ("MPL-1.1", 18679, "94ff42a0ae3e7e9c907d3cfdddf16d991c10dc22cc8214498902fd03bdc34847"),
    ("MPL-2.0", 11916, "b203b68ce18fc8813145291e137d23b974d9d04de13b0366be0bb4431a2d1cb1"),
    ("NCSA", 1269, "8df609c864d40eadb791f24a8b8ec5684ea99f2db261708989a2e578bf36f708"),
    ("OFL-1.1", 3222, "4c8b6b65e9f83dd72e14e524fe3a5d2ef2b0d6cb4f841956d20d056d402c63fe"),
    ("OFL-1.1", 3354, "15dc3166aaed2d338c00b0df4b56987184c3567e40e54492690868db1ae23ef1"),
    ("Unicode-3.0", 1575, "928f79482d8ffa4dcf83869eb05f750fcb5b8e5a5705a5494e887fa1765cc503"),
    ("Unlicense", 972, "bb28cc84551e602fa595813d0910e669c92cf2465e9b1bdc916144ab8bc37666"),
    ("Unlicense", 981, "1dd2f754334d481501036f1d6bef584d2b71a9edeffd6efe1063054471ad885d"),
    ("Unlicense", 984, "701d4efae695349ac8e6834af668df23c0c0decae1030bbde130025b73bca537"),
    ("Zlib", 652, "4b10349609035ef9f81921ed02147e8589fc2deeba3fe691baa68eea03c86563"),
    ("Zlib", 663, "3771e1d11c2aabc81c11f97965c9a967c86350171fd4faa6b444c771eb821e56"),
    ("Zlib", 666, "dc7a138bfab211b18230258db5b6e7df7954298b87a8ec61bcb0fd8e482aef53"),
]
